SELECT run_id, artefact, 0::BIGINT AS seq, 'LogGroup: ' || log_group AS line FROM log_artefact
UNION ALL
SELECT run_id, artefact,
       row_number() OVER (PARTITION BY run_id, artefact ORDER BY ts, log_stream, event_id), line
FROM run_event
