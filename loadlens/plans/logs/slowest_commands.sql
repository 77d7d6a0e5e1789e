SELECT run_id,
       (row_number() OVER (PARTITION BY run_id ORDER BY duration_us DESC, ts, event_id))::INT
           AS place,
       event_id, ts, node, command, cache_key, duration_us
FROM run_event JOIN slow_entry USING (event_id) WHERE artefact = 'elasticache' QUALIFY place <= 10
