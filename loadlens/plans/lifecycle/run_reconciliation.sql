SELECT if(run_id IS NULL, 'never_exported', 'no_start') AS finding,
       coalesce(d.cluster_id, r.cluster_id) AS cluster_id,
       coalesce(d.export_time, r.export_time) AS export_time, first_event_id, run_id
FROM derived_run d FULL JOIN run r
  ON d.cluster_id = r.cluster_id AND abs(date_diff('minute', d.export_time, r.export_time)) <= 5
WHERE run_id IS NULL OR first_event_id IS NULL
