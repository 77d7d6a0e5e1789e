WITH RECURSIVE decision(cluster_id, turn, admitted, deadline) AS (
    SELECT cluster_id, 0::BIGINT, false, NULL::TIMESTAMP FROM start_rules
    UNION ALL
    SELECT s.cluster_id, s.turn,
           NOT late AND refusal IS NULL
               AND (deadline > ts + INTERVAL 1 MINUTE) IS NOT TRUE AS counts,
           if(counts, date_trunc('minute', ts + to_minutes(duration)), deadline)
    FROM decision d JOIN screened_start s ON s.cluster_id = d.cluster_id AND s.turn = d.turn + 1
),
test AS (
    SELECT cluster_id, event_id, ts, deadline AS shutdown,
           date_trunc('minute', ts + to_minutes(verify_delay)) AS verification,
           lead(ts, 1, 'infinity'::TIMESTAMP) OVER (PARTITION BY cluster_id ORDER BY turn) AS next
    FROM decision JOIN screened_start USING (cluster_id, turn) WHERE admitted
),
verified AS (
    SELECT t.*, coalesce(s.live, true) AS service_live, coalesce(c.live, true) AS cache_live
    FROM (FROM test WHERE verification <= next) t
    ASOF LEFT JOIN (FROM deciding_snapshot WHERE kind = 'service') s
      ON s.cluster_id = t.cluster_id AND t.verification >= s.ts
    ASOF LEFT JOIN (FROM deciding_snapshot WHERE kind = 'cache') c
      ON c.cluster_id = t.cluster_id AND t.verification >= c.ts
)
SELECT cluster_id, event_id, 'started' AS notice, ts AS due_at FROM test
UNION ALL
SELECT cluster_id, event_id, 'complete', shutdown FROM test WHERE shutdown <= next
UNION ALL
SELECT cluster_id, event_id, 'service_running', verification FROM verified WHERE service_live
UNION ALL
SELECT cluster_id, event_id, 'cache_running', verification FROM verified WHERE cache_live
UNION ALL
SELECT cluster_id, event_id, 'ok', verification FROM verified WHERE NOT (service_live OR cache_live)
