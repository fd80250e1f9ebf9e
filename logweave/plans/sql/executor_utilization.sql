-- Busy share of the core time of every announced executor.
WITH e AS (
  SELECT msg_key, value AS j, json_extract_string(value, '$.Event') AS event
  FROM listener_messages
  WHERE msg_key IS NOT NULL AND json_valid(value) AND json_type(value) = 'OBJECT'),
ends AS (
  SELECT msg_key, json_extract_string(j, '$."Task Info"."Executor ID"') AS executor_id,
         TRY_CAST(json_extract(j, '$."Task Info"."Launch Time"') AS BIGINT) AS launch_time,
         TRY_CAST(json_extract(j, '$."Task Info"."Finish Time"') AS BIGINT) AS finish_time
  FROM e WHERE event = 'SparkListenerTaskEnd'),
named AS (
  SELECT msg_key, event, json_extract_string(j, '$."Executor ID"') AS executor_id,
         TRY_CAST(json_extract(j, '$.Timestamp') AS BIGINT) AS ts,
         TRY_CAST(json_extract(j, '$."Executor Info"."Total Cores"') AS BIGINT) AS cores
  FROM e WHERE event IN ('SparkListenerExecutorAdded', 'SparkListenerExecutorRemoved', 'SparkListenerApplicationEnd')),
added AS (
  SELECT msg_key, executor_id, min(ts) AS added_ms, max(cores) AS cores FROM named
  WHERE event = 'SparkListenerExecutorAdded' AND executor_id IS NOT NULL GROUP BY ALL),
timed AS (
  SELECT msg_key AS app_id, executor_id, added_ms, cores,
         coalesce((SELECT min(ts) FROM named n WHERE n.event = 'SparkListenerExecutorRemoved'
                     AND n.msg_key = a.msg_key AND n.executor_id = a.executor_id),
                  (SELECT max(ts) FROM named n WHERE n.event = 'SparkListenerApplicationEnd' AND n.msg_key = a.msg_key),
                  (SELECT max(finish_time) FROM ends t WHERE t.msg_key = a.msg_key)) AS end_ms,
         coalesce((SELECT sum(finish_time - launch_time) FROM ends t
                   WHERE t.msg_key = a.msg_key AND t.executor_id = a.executor_id), 0)::BIGINT AS busy_ms
  FROM added a)
SELECT app_id, executor_id, added_ms, end_ms, cores, busy_ms,
       CASE WHEN cores * (end_ms - added_ms) > 0 THEN busy_ms / (cores * (end_ms - added_ms))::DOUBLE END AS utilization
FROM timed
