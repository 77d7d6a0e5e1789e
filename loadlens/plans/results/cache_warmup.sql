WITH read_minute AS (
    SELECT run_id, minute, sum(value) FILTER (metric_name = 'CacheHits') AS hits,
           hits + sum(value) FILTER (metric_name = 'CacheMisses') AS reads,
           count(*) OVER (PARTITION BY run_id) AS n,
           row_number() OVER (PARTITION BY run_id ORDER BY minute) AS turn
    FROM run_node_sample GROUP BY run_id, minute HAVING reads > 0
),
settled AS (
    SELECT run_id, 100 * sum(hits) / sum(reads) AS settled_pct
    FROM read_minute WHERE n >= 4 AND turn > n - n // 2 GROUP BY ALL
)
SELECT run_id, n AS read_minutes, settled_pct,
       min(minute) FILTER (100 * hits / reads >= 0.95 * settled_pct) AS warm_at,
       date_diff('minute', min(minute), warm_at)::INT AS warmup_minutes
FROM read_minute JOIN settled USING (run_id) GROUP BY run_id, n, settled_pct
