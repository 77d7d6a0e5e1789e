SELECT event_id, ts, ts::DATE AS day, log_group, log_stream, message, deliveries FROM log_event
