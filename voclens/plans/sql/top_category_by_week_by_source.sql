-- The leading category of each week per source.
WITH c AS (SELECT source, date_trunc('week', created_at)::DATE AS week, category, count(*)::BIGINT AS count
           FROM feedback WHERE processing_failed = 0 GROUP BY 1, 2, 3),
r AS (SELECT *, row_number() OVER (PARTITION BY source, week ORDER BY count DESC, category ASC NULLS LAST) AS rn FROM c)
SELECT source, week, category, count FROM r WHERE rn = 1
