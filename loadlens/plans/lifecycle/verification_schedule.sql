SELECT cluster_id, first_event_id, export_time, verify_time,
       (lead(started_at) OVER in_time < verify_time) IS NOT TRUE AS fires,
       if(fires, NULL, lead(first_event_id) OVER in_time) AS superseded_by
FROM derived_run
WINDOW in_time AS (PARTITION BY cluster_id ORDER BY started_at, first_event_id)
