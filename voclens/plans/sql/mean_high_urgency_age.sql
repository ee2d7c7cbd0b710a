-- Count and mean age in days of high-urgency issues at 2026-01-15.
WITH h AS (SELECT *, epoch_us(TIMESTAMP '2026-01-15 00:00:00') - epoch_us(created_at) AS us FROM feedback WHERE processing_failed = 0 AND urgency = 'high')
SELECT count(*)::BIGINT AS n, sum(us::HUGEINT)::DOUBLE / count(*) / 86400000000 AS avg_age_days FROM h
