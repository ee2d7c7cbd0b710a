-- Replies with whitespace, a leading json or bare fence and a trailing fence removed.
WITH r AS (SELECT reply_id, any_value(reply) AS reply FROM model_replies WHERE reply IS NOT NULL GROUP BY reply_id),
a AS (SELECT reply_id, regexp_replace(reply, '^[\x{09}-\x{0D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\x{09}-\x{0D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS s FROM r),
b AS (SELECT reply_id, CASE WHEN starts_with(s, '```json') THEN s[8:] ELSE s END AS s FROM a),
c AS (SELECT reply_id, CASE WHEN starts_with(s, '```') THEN s[4:] ELSE s END AS s FROM b),
d AS (SELECT reply_id, CASE WHEN ends_with(s, '```') THEN s[:length(s) - 3] ELSE s END AS s FROM c)
SELECT reply_id, regexp_replace(s, '^[\x{09}-\x{0D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\x{09}-\x{0D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS stripped FROM d
