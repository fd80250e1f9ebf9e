-- Task ends and task time per user, by the earliest start of each application.
WITH starts AS (
  SELECT json_extract_string(value, '$."App ID"') AS app_id, json_extract_string(value, '$.User') AS app_user,
         TRY_CAST(json_extract(value, '$.Timestamp') AS BIGINT) AS ts
  FROM listener_messages WHERE json_valid(value) AND json_extract_string(value, '$.Event') = 'SparkListenerApplicationStart'),
users AS (
  SELECT app_id, app_user FROM starts
  QUALIFY row_number() OVER (PARTITION BY app_id ORDER BY ts NULLS LAST, app_user NULLS LAST) = 1),
ends AS (
  SELECT msg_key, TRY_CAST(json_extract(value, '$."Task Info"."Finish Time"') AS BIGINT)
           - TRY_CAST(json_extract(value, '$."Task Info"."Launch Time"') AS BIGINT) AS took
  FROM listener_messages WHERE json_valid(value) AND json_extract_string(value, '$.Event') = 'SparkListenerTaskEnd')
SELECT app_user, count(*) AS task_ends, coalesce(sum(took), 0)::BIGINT AS total_duration_ms
FROM ends LEFT JOIN users ON app_id = msg_key GROUP BY app_user
