SELECT run_id, kind, count(*) FILTER (live) AS live_snapshots,
       min(ts) FILTER (live) AS first_live_at, max(ts) FILTER (live) AS last_live_at,
       last(live ORDER BY ts, state_id) AS still_open
FROM run JOIN resource_snapshot USING (cluster_id)
WHERE kind IN ('service', 'cache') AND ts >= verify_time AND ts < verify_time + INTERVAL 24 HOUR
GROUP BY ALL HAVING bool_or(live)
