SELECT event_id, cluster_id, ts, deliveries FROM start_event
