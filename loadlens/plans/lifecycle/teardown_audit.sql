WITH checked AS (
    SELECT run_id, coalesce(s.live, true) AS service_live, coalesce(c.live, true) AS cache_live,
           coalesce(s.detail, 'describe_failed: no_snapshot') AS service_detail,
           coalesce(c.detail, 'describe_failed: no_snapshot') AS cache_detail
    FROM (FROM run WHERE verify_time IS NOT NULL) r
    ASOF LEFT JOIN (FROM deciding_snapshot WHERE kind = 'service') s
      ON s.cluster_id = r.cluster_id AND r.verify_time >= s.ts
    ASOF LEFT JOIN (FROM deciding_snapshot WHERE kind = 'cache') c
      ON c.cluster_id = r.cluster_id AND r.verify_time >= c.ts
)
SELECT run_id, verdict, service_detail, cache_detail
FROM checked, unnest(['service_running', 'cache_running', 'ok']) AS verdicts(verdict)
WHERE CASE verdict WHEN 'service_running' THEN service_live WHEN 'cache_running' THEN cache_live
                   ELSE NOT service_live AND NOT cache_live END
