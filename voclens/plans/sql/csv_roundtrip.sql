-- The distinct incoming rows without their landing time, as export files must hold them.
SELECT file_name, row_no, any_value(id) AS id, any_value(source) AS source, any_value(text) AS text,
       any_value(created_at) AS created_at
FROM feedback_csv GROUP BY file_name, row_no
