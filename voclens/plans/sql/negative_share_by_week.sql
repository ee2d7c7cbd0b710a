-- Weekly negative share.
WITH d AS (SELECT date_trunc('week', created_at)::DATE AS week, count(*)::BIGINT AS total,
                  count(*) FILTER (WHERE sentiment = 'negative')::BIGINT AS g
           FROM feedback WHERE processing_failed = 0 GROUP BY 1)
SELECT week, total, g AS negative_count, ((200 * g::HUGEINT + total) // (2 * total))::DOUBLE / 100 AS negative_ratio
FROM d ORDER BY week
