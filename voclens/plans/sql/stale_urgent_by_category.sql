-- Stale high-urgency issues per category.
WITH h AS (SELECT *, epoch_us(TIMESTAMP '2026-01-15 00:00:00') - epoch_us(created_at) AS us FROM feedback WHERE processing_failed = 0 AND urgency = 'high'),
s AS (SELECT count(*)::HUGEINT AS n, sum(us::HUGEINT) AS tot FROM h),
st AS (SELECT category, (sign(us) * ((abs(us) + 4320000000) // 8640000000))::DOUBLE / 10 AS age_days
       FROM h, s WHERE us::HUGEINT * s.n > s.tot)
SELECT category, count(*)::BIGINT AS stale, max(age_days) AS oldest_age_days FROM st GROUP BY category
