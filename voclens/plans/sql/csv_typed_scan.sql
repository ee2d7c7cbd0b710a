-- Typed view of every distinct incoming row: parsed id and time with validity flags, cleaned text.
WITH r AS (SELECT file_name, row_no, any_value(id) AS raw_id, any_value(source) AS source, any_value(text) AS text,
                  any_value(created_at) AS raw FROM feedback_csv GROUP BY file_name, row_no),
s AS (SELECT *, CASE WHEN regexp_full_match(regexp_replace(raw_id, '^[\x{09}-\x{0D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\x{09}-\x{0D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '[+-]?[0-9]+')
            THEN TRY_CAST(regexp_replace(raw_id, '^[\x{09}-\x{0D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\x{09}-\x{0D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS BIGINT) END AS id FROM r),
p AS (SELECT *, regexp_full_match(raw, '^([0-9]{4})-([0-9]{2})-([0-9]{2})(?:[T ]([0-9]{2}):([0-9]{2})(?::([0-9]{2})(?:\.([0-9]{1,6}))?)?(Z|[+-][0-9]{2}:[0-9]{2})?)?$') AS ok,
              regexp_extract(raw, '^([0-9]{4})-([0-9]{2})-([0-9]{2})(?:[T ]([0-9]{2}):([0-9]{2})(?::([0-9]{2})(?:\.([0-9]{1,6}))?)?(Z|[+-][0-9]{2}:[0-9]{2})?)?$', ['y', 'mo', 'd', 'h', 'mi', 's', 'f', 'z']) AS g FROM s),
q AS (SELECT *, CASE WHEN ok THEN TRY_CAST(g.y AS INT) END AS y, CASE WHEN ok THEN coalesce(TRY_CAST(g.h AS INT), 0) END AS h,
              coalesce(TRY_CAST(g.mi AS INT), 0) AS mi, coalesce(TRY_CAST(g.s AS INT), 0) AS sec,
              coalesce(TRY_CAST(rpad(g.f, 6, '0') AS INT), 0) AS us,
              CASE WHEN g.z LIKE '+%' OR g.z LIKE '-%' THEN TRY_CAST(substr(g.z, 2, 2) AS INT) ELSE 0 END AS oh,
              CASE WHEN g.z LIKE '+%' OR g.z LIKE '-%' THEN TRY_CAST(substr(g.z, 5, 2) AS INT) ELSE 0 END AS om,
              CASE WHEN g.z LIKE '-%' THEN -1 ELSE 1 END AS sg FROM p),
t AS (SELECT *, CASE WHEN ok AND y >= 1 AND h <= 23 AND mi <= 59 AND sec <= 59 AND oh <= 23 AND om <= 59
                      AND try_strptime(g.y || '-' || g.mo || '-' || g.d, '%Y-%m-%d') IS NOT NULL
                 THEN (try_strptime(g.y || '-' || g.mo || '-' || g.d, '%Y-%m-%d')::TIMESTAMP
                       + to_hours(h) + to_minutes(mi) + to_seconds(sec) + to_microseconds(us)
                       - to_minutes(sg * (oh * 60 + om))) END AS parsed FROM q)
SELECT file_name, row_no, id, id IS NOT NULL AS id_valid, coalesce(source, '') AS source,
       trim(regexp_replace(coalesce(text, ''), '[\x{09}-\x{0D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ' ', 'g'), ' ') AS text,
       parsed AS created_at, parsed IS NOT NULL AS created_at_valid
FROM t
