-- Line texts occurring more than once, with the first occurrence by file name then line number.
WITH ranked AS (
  SELECT line, file_name, line_no,
         count(*) OVER (PARTITION BY line) AS copies,
         row_number() OVER (PARTITION BY line ORDER BY file_name, line_no) AS rn
  FROM visit_log)
SELECT line, copies::BIGINT AS copies, file_name AS first_file_name, line_no AS first_line_no
FROM ranked WHERE rn = 1 AND copies > 1
