-- Each week's leader beside the previous reported week's leader.
WITH c AS (SELECT date_trunc('week', created_at)::DATE AS week, category, count(*)::BIGINT AS count
           FROM feedback WHERE processing_failed = 0 GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY week ORDER BY count DESC, category ASC NULLS LAST) AS rn FROM c),
t AS (SELECT week, category, count FROM r WHERE rn = 1)
SELECT week, category, count,
       lag(category) OVER (ORDER BY week) AS previous_category,
       CASE WHEN lag(week) OVER (ORDER BY week) IS NULL THEN false
            ELSE category IS DISTINCT FROM lag(category) OVER (ORDER BY week) END AS changed
FROM t ORDER BY week
