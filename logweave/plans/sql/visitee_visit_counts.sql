-- Lines per exact visitee name, over lines with at least 21 fields.
WITH pieces AS (SELECT string_split(line, ',') AS p FROM visit_log)
SELECT p[20] AS last_name, p[21] AS first_name, count(*)::BIGINT AS cnt
FROM pieces WHERE len(p) >= 21
GROUP BY ALL
