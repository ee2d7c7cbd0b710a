-- Labelled rows per category and sentiment.
SELECT category, sentiment, count(*)::BIGINT AS count FROM feedback WHERE processing_failed = 0 GROUP BY 1, 2
