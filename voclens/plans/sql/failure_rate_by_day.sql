-- Daily labelling health over all stored rows.
SELECT created_at::DATE AS day, count(*)::BIGINT AS total,
       count(*) FILTER (WHERE processing_failed = 1)::BIGINT AS failed,
       count(*) FILTER (WHERE processing_failed IS NULL)::BIGINT AS unflagged,
       (count(*) FILTER (WHERE processing_failed = 1))::DOUBLE / count(*) AS failure_ratio
FROM feedback GROUP BY 1 ORDER BY 1
