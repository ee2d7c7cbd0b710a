-- The leading category of each week.
WITH c AS (SELECT date_trunc('week', created_at)::DATE AS week, category, count(*)::BIGINT AS count
           FROM feedback WHERE processing_failed = 0 GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY week ORDER BY count DESC, category ASC NULLS LAST) AS rn FROM c)
SELECT week, category, count FROM r WHERE rn = 1 ORDER BY week
