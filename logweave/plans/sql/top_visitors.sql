-- The ten most frequent exact visitor names (fields 0-2), ties by name.
WITH pieces AS (SELECT string_split(line, ',') AS p FROM visit_log)
SELECT p[1] AS last_name, p[2] AS first_name, p[3] AS middle_name, count(*)::BIGINT AS cnt
FROM pieces WHERE len(p) >= 3
GROUP BY ALL
ORDER BY cnt DESC, last_name, first_name, middle_name
LIMIT 10
