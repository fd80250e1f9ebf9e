-- The most visitors inside in any minute of each day, counted at midnight and at every arrival.
WITH fields AS (
  SELECT string_split(line, ',') AS f FROM visit_log),
times AS (
  SELECT f[7] AS a, f[9] AS d FROM fields WHERE len(f) >= 9),
stays AS (
  SELECT try_strptime(a, '%m/%d/%Y %H:%M') AS arrival, try_strptime(d, '%m/%d/%Y %H:%M') AS departure FROM times
  WHERE regexp_full_match(a, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4} ([01]?[0-9]|2[0-3]):[0-5][0-9]')
    AND regexp_full_match(d, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4} ([01]?[0-9]|2[0-3]):[0-5][0-9]')),
valid AS (SELECT * FROM stays WHERE departure > arrival),
moments AS (
  SELECT arrival AS minute FROM valid
  UNION
  SELECT unnest(generate_series(date_trunc('day', arrival) + INTERVAL 1 DAY, departure - INTERVAL 1 MINUTE,
                                INTERVAL 1 DAY)) FROM valid),
changes AS (
  SELECT minute, 0 AS step FROM moments
  UNION ALL SELECT arrival, 1 FROM valid
  UNION ALL SELECT departure, -1 FROM valid),
inside AS (
  SELECT minute, sum(sum(step)) OVER (ORDER BY minute) AS n FROM changes GROUP BY minute)
SELECT minute::DATE AS day, max(n)::BIGINT AS peak_visitors FROM inside GROUP BY ALL HAVING max(n) > 0
