-- Titles held by two or more pages.
WITH offsets AS (
  SELECT file_name, sum(count(*)) OVER (ORDER BY file_name) - count(*) AS off
  FROM title_lines GROUP BY file_name),
pages AS (
  SELECT (t.line_no + o.off)::BIGINT AS id, t.title FROM title_lines t JOIN offsets o USING (file_name))
SELECT title, count(*)::BIGINT AS pages, min(id) AS first_id FROM pages GROUP BY title HAVING count(*) > 1
