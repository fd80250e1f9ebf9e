-- The ten most frequent exact visitee names (fields 19-20), ties by name.
WITH pieces AS (SELECT string_split(line, ',') AS p FROM visit_log)
SELECT p[20] AS last_name, p[21] AS first_name, count(*)::BIGINT AS cnt
FROM pieces WHERE len(p) >= 21
GROUP BY ALL
ORDER BY cnt DESC, last_name, first_name
LIMIT 10
