SELECT run_id, throughput, (count(*) OVER earlier)::INT AS baseline_runs,
       median(throughput) OVER earlier AS baseline, throughput / baseline AS ratio,
       coalesce(ratio < 0.9, false) AS regressed
FROM measured_run
WINDOW earlier AS (PARTITION BY team, engine, node_type, workload ORDER BY export_time, run_id
                   ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING)
