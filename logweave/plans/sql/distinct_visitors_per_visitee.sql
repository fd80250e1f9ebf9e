-- Per visitee: lines and distinct exact visitor names.
WITH pieces AS (SELECT string_split(line, ',') AS p FROM visit_log)
SELECT p[20] AS last_name, p[21] AS first_name, count(*)::BIGINT AS visits,
       count(DISTINCT [p[1], p[2], p[3]])::BIGINT AS distinct_visitors
FROM pieces WHERE len(p) >= 21
GROUP BY ALL
