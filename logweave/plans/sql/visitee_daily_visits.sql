-- Visits per visitee and arrival day; unusable arrival times share a null day.
WITH fields AS (
  SELECT string_split(line, ',') AS f FROM visit_log),
visits AS (
  SELECT f[20] AS last_name, f[21] AS first_name, f[7] AS arrival FROM fields WHERE len(f) >= 21)
SELECT last_name, first_name,
       CASE WHEN regexp_full_match(arrival, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4} ([01]?[0-9]|2[0-3]):[0-5][0-9]')
            THEN try_strptime(arrival, '%m/%d/%Y %H:%M')::DATE END AS arrival_day,
       count(*) AS visits
FROM visits GROUP BY ALL
