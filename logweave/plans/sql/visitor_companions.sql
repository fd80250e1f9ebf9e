-- Pairs of visitors with one visitee in the same minute, on at least two days.
WITH fields AS (SELECT string_split(line, ',') AS f FROM visit_log),
long_enough AS (SELECT * FROM fields WHERE len(f) >= 21),
stays AS (
  SELECT DISTINCT f[20] AS l, f[21] AS fi, [f[1], f[2], f[3]] AS v,
         try_strptime(f[7], '%m/%d/%Y %H:%M') AS a, try_strptime(f[9], '%m/%d/%Y %H:%M') AS d
  FROM long_enough
  WHERE regexp_full_match(f[7], '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4} ([01]?[0-9]|2[0-3]):[0-5][0-9]')
    AND regexp_full_match(f[9], '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4} ([01]?[0-9]|2[0-3]):[0-5][0-9]')),
both_inside AS (
  SELECT x.l, x.fi, x.v AS a, y.v AS b, greatest(x.a, y.a) AS since, least(x.d, y.d) AS until
  FROM stays x JOIN stays y ON x.l = y.l AND x.fi = y.fi AND x.v < y.v AND x.a < y.d AND y.a < x.d AND x.a < x.d AND y.a < y.d),
days AS (
  SELECT DISTINCT l, fi, a, b,
         unnest(generate_series(date_trunc('day', since), until - INTERVAL 1 MINUTE, INTERVAL 1 DAY)) AS day
  FROM both_inside)
SELECT l AS visitee_last_name, fi AS visitee_first_name, a[1] AS a_last_name, a[2] AS a_first_name, a[3] AS a_middle_name,
       b[1] AS b_last_name, b[2] AS b_first_name, b[3] AS b_middle_name, count(*) AS days
FROM days GROUP BY ALL HAVING count(*) >= 2
