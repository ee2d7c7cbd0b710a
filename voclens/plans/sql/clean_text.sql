-- Cleaned text of every distinct incoming row: whitespace runs become one space, ends trimmed.
SELECT file_name, row_no,
       trim(regexp_replace(coalesce(any_value(text), ''), '[\x{09}-\x{0D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ' ', 'g'), ' ') AS text
FROM feedback_csv GROUP BY file_name, row_no
