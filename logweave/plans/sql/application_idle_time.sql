-- Time of each application with and without a running task; tasks are joined where they touch.
WITH e AS (
  SELECT msg_key AS app_id, value AS j, json_extract_string(value, '$.Event') AS event
  FROM listener_messages
  WHERE msg_key IS NOT NULL AND json_valid(value) AND json_type(value) = 'OBJECT'),
tasks AS (
  SELECT DISTINCT app_id, TRY_CAST(json_extract(j, '$."Task Info"."Launch Time"') AS BIGINT) AS a,
         TRY_CAST(json_extract(j, '$."Task Info"."Finish Time"') AS BIGINT) AS b
  FROM e WHERE event = 'SparkListenerTaskEnd'),
valid AS (SELECT * FROM tasks WHERE b > a),
marked AS (
  SELECT *, max(b) OVER (PARTITION BY app_id ORDER BY a, b ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS until
  FROM valid),
-- The time from the end of everything before a task to its launch is idle; the rest is busy.
gaps AS (SELECT app_id, greatest(a - until, 0) AS gap FROM marked),
times AS (
  SELECT app_id, a AS t FROM valid UNION ALL SELECT app_id, b FROM valid
  UNION ALL SELECT app_id, TRY_CAST(json_extract(j, '$.Timestamp') AS BIGINT) FROM e
  WHERE event IN ('SparkListenerApplicationStart', 'SparkListenerApplicationEnd')),
span AS (SELECT app_id, min(t) AS first_ms, max(t) AS last_ms FROM times WHERE t IS NOT NULL GROUP BY ALL),
worked AS (SELECT app_id, min(a) AS a, max(b) AS b FROM valid GROUP BY ALL),
idle AS (SELECT app_id, sum(gap) AS total, max(gap) AS longest FROM gaps GROUP BY ALL)
SELECT app_id, first_ms, last_ms, coalesce(b - a - coalesce(total, 0), 0)::BIGINT AS busy_ms,
       (last_ms - first_ms - coalesce(b - a - coalesce(total, 0), 0))::BIGINT AS idle_ms,
       CASE WHEN a IS NULL THEN last_ms - first_ms
            ELSE greatest(a - first_ms, last_ms - b, coalesce(longest, 0)) END::BIGINT AS longest_idle_ms
FROM span LEFT JOIN worked USING (app_id) LEFT JOIN idle USING (app_id)
