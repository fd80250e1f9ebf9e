-- Tasks without an end, in applications without one, that run for longer than their stage's mean.
WITH e AS (
  SELECT msg_key AS app_id, value AS j, json_extract_string(value, '$.Event') AS event
  FROM listener_messages
  WHERE msg_key IS NOT NULL AND json_valid(value) AND json_type(value) = 'OBJECT'),
tasks AS (
  SELECT app_id, event, TRY_CAST(json_extract(j, '$."Stage ID"') AS BIGINT) AS stage_id,
         TRY_CAST(json_extract(j, '$."Task Info"."Task ID"') AS BIGINT) AS task_id,
         TRY_CAST(json_extract(j, '$."Task Info"."Launch Time"') AS BIGINT) AS launch,
         TRY_CAST(json_extract(j, '$."Task Info"."Finish Time"') AS BIGINT) AS finish
  FROM e WHERE event IN ('SparkListenerTaskStart', 'SparkListenerTaskEnd')),
means AS (
  SELECT app_id, stage_id, trunc(sum(finish - launch)::DOUBLE / count(finish - launch))::BIGINT AS stage_mean_ms
  FROM tasks WHERE event = 'SparkListenerTaskEnd' AND finish IS NOT NULL AND launch IS NOT NULL GROUP BY ALL),
running AS (
  SELECT app_id, stage_id, task_id, min(launch) FILTER (event = 'SparkListenerTaskStart') AS launch_time
  FROM tasks WHERE stage_id IS NOT NULL AND task_id IS NOT NULL
  GROUP BY ALL HAVING count(*) FILTER (event = 'SparkListenerTaskEnd') = 0),
late AS (
  SELECT r.*, (SELECT epoch_ms(max(append_time)) FROM listener_messages) - launch_time AS running_ms, stage_mean_ms
  FROM running r JOIN means USING (app_id, stage_id)
  WHERE app_id NOT IN (SELECT app_id FROM e WHERE event = 'SparkListenerApplicationEnd'))
SELECT app_id, stage_id, task_id, launch_time, running_ms, stage_mean_ms FROM late WHERE running_ms > stage_mean_ms
