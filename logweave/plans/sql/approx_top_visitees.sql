-- Visitees with at least 1% of the lines that have 21 fields, with their exact line counts.
WITH pieces AS (SELECT string_split(line, ',') AS p FROM visit_log),
visits AS (SELECT p[20] AS last_name, p[21] AS first_name FROM pieces WHERE len(p) >= 21),
counts AS (SELECT last_name, first_name, count(*) AS cnt FROM visits GROUP BY ALL)
SELECT last_name, first_name, cnt::DOUBLE AS est_cnt
FROM counts
WHERE cnt >= 0.01 * (SELECT count(*) FROM visits)
