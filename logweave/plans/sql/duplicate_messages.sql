-- Messages with equal key and value delivered more than once.
SELECT msg_key, value, count(*)::BIGINT AS copies, timezone('UTC', min(append_time)) AS first_append_time
FROM listener_messages GROUP BY msg_key, value HAVING count(*) > 1
