-- Position of each category within its week.
WITH c AS (SELECT date_trunc('week', created_at)::DATE AS week, category, count(*)::BIGINT AS count
           FROM feedback WHERE processing_failed = 0 GROUP BY 1, 2)
SELECT week, category, count,
       row_number() OVER (PARTITION BY week ORDER BY count DESC, category ASC NULLS LAST)::INTEGER AS rank_in_week
FROM c
