-- Labelled rows per Monday-based week and category.
SELECT date_trunc('week', created_at)::DATE AS week, category, count(*)::BIGINT AS count
FROM feedback WHERE processing_failed = 0 GROUP BY 1, 2
