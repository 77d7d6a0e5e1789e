SELECT run_id, artefact, event_id, ts, line FROM run_event
