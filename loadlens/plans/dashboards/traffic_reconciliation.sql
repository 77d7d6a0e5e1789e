WITH counted AS (
    SELECT run_id, five_minutes, metric_name, value FROM run_node_sample
    WHERE metric_name IN ('NetworkBytesIn', 'NetworkBytesOut')
    UNION ALL
    SELECT run_id, five_minutes, metric_name, value FROM artefact_sample
    WHERE namespace = 'ECS/ContainerInsights' AND len(dims) = 1
      AND metric_name IN ('NetworkTxBytes', 'NetworkRxBytes')
)
SELECT run_id, five_minutes AS bucket,
       sum(if(metric_name = 'NetworkTxBytes', value, 0)) / 300 / 2**20 AS tasks_sent_mib_per_s,
       sum(if(metric_name = 'NetworkRxBytes', value, 0)) / 300 / 2**20 AS tasks_received_mib_per_s,
       sum(if(metric_name = 'NetworkBytesIn', value, 0)) / 300 / 2**20 AS cache_received_mib_per_s,
       sum(if(metric_name = 'NetworkBytesOut', value, 0)) / 300 / 2**20 AS cache_sent_mib_per_s,
       cache_received_mib_per_s / nullif(tasks_sent_mib_per_s, 0) AS request_ratio,
       cache_sent_mib_per_s / nullif(tasks_received_mib_per_s, 0) AS reply_ratio
FROM counted GROUP BY run_id, five_minutes
