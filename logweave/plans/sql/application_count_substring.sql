-- Messages whose raw text mentions the application-start event name.
SELECT count(*)::BIGINT AS num_apps FROM listener_messages WHERE contains(value, 'SparkListenerApplicationStart')
