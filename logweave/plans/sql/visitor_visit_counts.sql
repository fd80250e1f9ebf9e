-- Lines per exact visitor name, over lines with at least 3 fields.
WITH pieces AS (SELECT string_split(line, ',') AS p FROM visit_log)
SELECT p[1] AS last_name, p[2] AS first_name, p[3] AS middle_name, count(*)::BIGINT AS cnt
FROM pieces WHERE len(p) >= 3
GROUP BY ALL
