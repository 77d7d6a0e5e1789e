WITH contribution AS (
    SELECT run_id, node_type, date_diff('minute', began, minute)::INT AS elapsed_min,
           avg(value) AS cpu
    FROM run_node_sample
    JOIN (SELECT run_id, min(minute) AS began FROM minute_rate GROUP BY ALL) USING (run_id)
    WHERE metric_name = 'CPUUtilization' AND minute >= began GROUP BY ALL
)
SELECT node_type, elapsed_min, count(*) AS run_count, quantile_cont(cpu, 0.1) AS cpu_p10,
       quantile_cont(cpu, 0.5) AS cpu_p50, quantile_cont(cpu, 0.9) AS cpu_p90
FROM contribution GROUP BY ALL
