-- Every distinct record of at least 21 fields, with the first and last file that holds it and its number of lines.
WITH records AS (
  SELECT file_name, CASE WHEN line LIKE '%' || chr(13) THEN left(line, -1) ELSE line END AS record FROM visit_log),
fields AS (SELECT *, string_split(record, ',') AS f FROM records)
SELECT record, f[1] AS visitor_last_name, f[2] AS visitor_first_name, f[3] AS visitor_middle_name,
       f[20] AS visitee_last_name, f[21] AS visitee_first_name,
       min(file_name) AS first_release, max(file_name) AS last_release, count(*) AS copies
FROM fields WHERE len(f) >= 21 GROUP BY record, f
