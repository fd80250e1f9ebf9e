-- The ten most frequent exact visitor-visitee pairs, ties by the five names in order.
WITH pieces AS (SELECT string_split(line, ',') AS p FROM visit_log)
SELECT p[1] AS visitor_last_name, p[2] AS visitor_first_name, p[3] AS visitor_middle_name,
       p[20] AS visitee_last_name, p[21] AS visitee_first_name, count(*)::BIGINT AS cnt
FROM pieces WHERE len(p) >= 21
GROUP BY ALL
ORDER BY cnt DESC, visitor_last_name, visitor_first_name, visitor_middle_name,
         visitee_last_name, visitee_first_name
LIMIT 10
