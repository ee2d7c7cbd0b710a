-- The overview per exact source value.
WITH l AS (SELECT * FROM feedback WHERE processing_failed = 0),
c AS (SELECT source, category, count(*) AS n, min(id) AS first_id FROM l GROUP BY source, category),
t AS (SELECT source, category AS top_category,
             row_number() OVER (PARTITION BY source ORDER BY n DESC, first_id ASC) AS rn FROM c),
a AS (SELECT source, count(*)::BIGINT AS total_reviews,
             count(*) FILTER (WHERE sentiment = 'positive')::BIGINT AS positive,
             count(*) FILTER (WHERE sentiment = 'negative')::BIGINT AS negative,
             count(*) FILTER (WHERE sentiment = 'neutral')::BIGINT AS neutral,
             count(*) FILTER (WHERE sentiment = 'mixed')::BIGINT AS mixed,
             count(*) FILTER (WHERE urgency = 'high')::BIGINT AS high_urgency_count
      FROM l GROUP BY source)
SELECT a.*, t.top_category FROM a JOIN t ON a.source = t.source AND t.rn = 1
