-- One-row overview of labelled feedback; top category ties go to the smallest id.
WITH l AS (SELECT * FROM feedback WHERE processing_failed = 0),
c AS (SELECT category, count(*) AS n, min(id) AS first_id FROM l GROUP BY category),
t AS (SELECT category FROM c ORDER BY n DESC, first_id ASC LIMIT 1)
SELECT count(*)::BIGINT AS total_reviews,
       count(*) FILTER (WHERE sentiment = 'positive')::BIGINT AS positive,
       count(*) FILTER (WHERE sentiment = 'negative')::BIGINT AS negative,
       count(*) FILTER (WHERE sentiment = 'neutral')::BIGINT AS neutral,
       count(*) FILTER (WHERE sentiment = 'mixed')::BIGINT AS mixed,
       count(*) FILTER (WHERE urgency = 'high')::BIGINT AS high_urgency_count,
       (SELECT category FROM t) AS top_category
FROM l
