-- Daily negative share and its trailing three-row mean, rounded with integer arithmetic.
WITH d AS (SELECT created_at::DATE AS day, count(*)::BIGINT AS total,
                  count(*) FILTER (WHERE sentiment = 'negative')::BIGINT AS g
           FROM feedback WHERE processing_failed = 0 GROUP BY 1),
r AS (SELECT *, (2 * g::HUGEINT * CAST('100000000000000000000' AS HUGEINT) + total) // (2 * total) AS r20 FROM d)
SELECT day, total, g AS negative_count,
       ((200 * g::HUGEINT + total) // (2 * total))::DOUBLE / 100 AS negative_ratio,
       ((2 * sum(r20) OVER w + count(*) OVER w * CAST('1000000000000000000' AS HUGEINT))
         // (2 * count(*) OVER w * CAST('1000000000000000000' AS HUGEINT)))::DOUBLE / 100 AS negative_ratio_3day_avg
FROM r
WINDOW w AS (ORDER BY day ROWS BETWEEN 2 PRECEDING AND CURRENT ROW)
ORDER BY day
