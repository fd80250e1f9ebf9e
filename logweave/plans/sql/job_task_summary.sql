-- Run time of every started job, and the task ends of the stages it lists.
WITH e AS (
  SELECT msg_key, value AS j, json_extract_string(value, '$.Event') AS event
  FROM listener_messages
  WHERE msg_key IS NOT NULL AND json_valid(value) AND json_type(value) = 'OBJECT'),
jobs AS (
  SELECT msg_key, event, TRY_CAST(json_extract(j, '$."Job ID"') AS BIGINT) AS job_id,
         TRY_CAST(json_extract(j, '$."Submission Time"') AS BIGINT) AS submitted,
         TRY_CAST(json_extract(j, '$."Completion Time"') AS BIGINT) AS completed,
         TRY_CAST(json_extract(j, '$."Stage IDs"') AS BIGINT[]) AS stage_ids
  FROM e WHERE event IN ('SparkListenerJobStart', 'SparkListenerJobEnd')),
starts AS (
  SELECT msg_key, job_id, min(submitted) AS submitted_ms FROM jobs
  WHERE event = 'SparkListenerJobStart' AND job_id IS NOT NULL GROUP BY ALL),
ends AS (
  SELECT msg_key, job_id, max(completed) AS completed_ms FROM jobs WHERE event = 'SparkListenerJobEnd' GROUP BY ALL),
listed AS (
  SELECT DISTINCT msg_key, job_id, unnest(stage_ids) AS stage_id FROM jobs WHERE event = 'SparkListenerJobStart'),
tasks AS (
  SELECT msg_key, TRY_CAST(json_extract(j, '$."Stage ID"') AS BIGINT) AS stage_id,
         TRY_CAST(json_extract(j, '$."Task Info".Failed') AS BOOLEAN) AS failed,
         TRY_CAST(json_extract(j, '$."Task Info"."Finish Time"') AS BIGINT)
           - TRY_CAST(json_extract(j, '$."Task Info"."Launch Time"') AS BIGINT) AS took
  FROM e WHERE event = 'SparkListenerTaskEnd'),
work AS (
  SELECT l.msg_key, l.job_id, count(*) AS task_ends, count(*) FILTER (t.failed) AS failed_tasks, sum(t.took) AS took
  FROM listed l JOIN tasks t ON t.msg_key = l.msg_key AND t.stage_id = l.stage_id GROUP BY ALL),
stages AS (
  SELECT msg_key, job_id, count(stage_id) AS stages FROM listed GROUP BY ALL)
SELECT s.msg_key AS app_id, s.job_id, submitted_ms, completed_ms, completed_ms - submitted_ms AS duration_ms,
       coalesce(stages, 0) AS stages, coalesce(task_ends, 0) AS task_ends, coalesce(failed_tasks, 0) AS failed_tasks,
       coalesce(took, 0)::BIGINT AS task_time_ms
FROM starts s LEFT JOIN ends USING (msg_key, job_id) LEFT JOIN stages USING (msg_key, job_id)
LEFT JOIN work USING (msg_key, job_id)
