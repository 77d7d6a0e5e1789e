SELECT run_id, time_text, namespace, metric_name, stat, value, unit, dimensions
FROM artefact_record WHERE artefact = 'loadgen_metrics'
