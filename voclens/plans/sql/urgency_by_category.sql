-- Labelled rows per category and urgency.
SELECT category, urgency, count(*)::BIGINT AS count FROM feedback WHERE processing_failed = 0 GROUP BY 1, 2
