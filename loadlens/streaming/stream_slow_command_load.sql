WITH slow AS (
    SELECT node, date_trunc('minute', ts) AS bucket, count(*) AS entries, max(duration_us) AS max_us
    FROM slow_entry JOIN log_event USING (event_id)
    WHERE ingested_at <= ts + INTERVAL 5 MINUTE GROUP BY ALL
),
busy AS (
    SELECT node, minute AS bucket, avg(value) AS avg_cpu_pct
    FROM node_sample WHERE metric_name = 'CPUUtilization' AND NOT late GROUP BY ALL
)
SELECT * FROM slow LEFT JOIN busy USING (node, bucket)
