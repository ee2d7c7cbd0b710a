-- The ten words of each week whose share of the labelled issues rose most since the labelled week before.
WITH i AS (SELECT id, date_trunc('week', created_at)::DATE AS week, lower(issue_summary) AS summary
           FROM feedback WHERE processing_failed = 0),
w AS (SELECT week, total, lag(week) OVER (ORDER BY week) AS previous_week, lag(total) OVER (ORDER BY week) AS previous_total
      FROM (SELECT week, count(*) AS total FROM i GROUP BY week)),
c AS (SELECT week, word, count(*) AS issues
      FROM (SELECT week, unnest(list_distinct(regexp_extract_all(summary, '[\p{L}\p{M}\p{N}]+'))) AS word FROM i) GROUP BY ALL),
r AS (SELECT c.week, c.word, c.issues, coalesce(p.issues, 0) AS previous_issues, w.total, w.previous_total,
             c.issues::HUGEINT * w.previous_total - coalesce(p.issues, 0)::HUGEINT * w.total AS gain
      FROM c JOIN w USING (week) LEFT JOIN c p ON p.week = w.previous_week AND p.word = c.word
      WHERE w.previous_week IS NOT NULL),
k AS (SELECT *, row_number() OVER (PARTITION BY week ORDER BY gain DESC, word) AS n FROM r WHERE gain > 0)
SELECT week, n::INT AS rank, word, issues::BIGINT AS issues, previous_issues::BIGINT AS previous_issues,
       issues / total - previous_issues / previous_total AS rise
FROM k WHERE n <= 10
