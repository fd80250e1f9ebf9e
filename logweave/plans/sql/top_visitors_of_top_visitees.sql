-- For each of the ten most frequent visitees, its three most frequent visitors.
WITH pieces AS (SELECT string_split(line, ',') AS p FROM visit_log),
visits AS (
  SELECT p[1] AS vl, p[2] AS vf, p[3] AS vm, p[20] AS el, p[21] AS ef
  FROM pieces WHERE len(p) >= 21),
visitees AS (
  SELECT el, ef, row_number() OVER (ORDER BY count(*) DESC, el, ef) AS visitee_rank
  FROM visits GROUP BY el, ef),
pairs AS (
  SELECT v.el, v.ef, visitee_rank, vl, vf, vm, count(*)::BIGINT AS cnt
  FROM visits v JOIN visitees e ON v.el = e.el AND v.ef = e.ef
  WHERE visitee_rank <= 10
  GROUP BY ALL),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY el, ef ORDER BY cnt DESC, vl, vf, vm) AS visitor_rank
  FROM pairs)
SELECT el AS visitee_last_name, ef AS visitee_first_name, visitee_rank::INTEGER AS visitee_rank,
       visitor_rank::INTEGER AS visitor_rank, vl AS last_name, vf AS first_name, vm AS middle_name, cnt
FROM ranked WHERE visitor_rank <= 3
