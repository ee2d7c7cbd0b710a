-- Review-queue size and age range per source.
SELECT source, count(*)::BIGINT AS failed, min(created_at) AS oldest, max(created_at) AS newest
FROM feedback WHERE processing_failed = 1 GROUP BY source
