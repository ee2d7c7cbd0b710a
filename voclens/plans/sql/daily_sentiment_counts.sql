-- Labelled rows per day, in total and per sentiment.
SELECT created_at::DATE AS day, count(*)::BIGINT AS total,
       count(*) FILTER (WHERE sentiment = 'positive')::BIGINT AS positive,
       count(*) FILTER (WHERE sentiment = 'negative')::BIGINT AS negative,
       count(*) FILTER (WHERE sentiment = 'neutral')::BIGINT AS neutral,
       count(*) FILTER (WHERE sentiment = 'mixed')::BIGINT AS mixed
FROM feedback WHERE processing_failed = 0 GROUP BY 1
