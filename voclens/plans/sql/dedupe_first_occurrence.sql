-- One row per valid id: its first row by landing time, file and row, and its number of rows.
WITH r AS (SELECT file_name, row_no, any_value(id) AS raw_id, any_value(text) AS text,
                  any_value(landed_at) AS landed_at FROM feedback_csv GROUP BY file_name, row_no),
v AS (SELECT *, CASE WHEN regexp_full_match(regexp_replace(raw_id, '^[\x{09}-\x{0D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\x{09}-\x{0D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '[+-]?[0-9]+')
            THEN TRY_CAST(regexp_replace(raw_id, '^[\x{09}-\x{0D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\x{09}-\x{0D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS BIGINT) END AS id FROM r)
SELECT id, arg_min(file_name, (landed_at, file_name, row_no)) AS file_name,
       arg_min(row_no, (landed_at, file_name, row_no)) AS row_no, count(*)::BIGINT AS occurrences
FROM v WHERE id IS NOT NULL GROUP BY id
