-- Lines with at least 21 fields, with visitor fields 0-2 and visitee fields 19-20.
WITH pieces AS (SELECT file_name, line_no, string_split(line, ',') AS p FROM visit_log)
SELECT file_name, line_no, p[1] AS visitor_last_name, p[2] AS visitor_first_name,
       p[3] AS visitor_middle_name, p[20] AS visitee_last_name, p[21] AS visitee_first_name
FROM pieces WHERE len(p) >= 21
