-- Messages per msg_key, null as one group.
SELECT msg_key, count(*)::BIGINT AS messages FROM listener_messages GROUP BY msg_key
