SELECT run_id, r.kind, count(ts) AS snapshots, min(ts) FILTER (NOT live) AS gone_at,
       (epoch_us(gone_at) - epoch_us(export_time)) / 1e6 AS lag_s,
       gone_at IS NULL OR lag_s > 900 AS overdue
FROM (SELECT *, unnest(['service', 'cache']) AS kind FROM run) r
LEFT JOIN deciding_snapshot s ON s.cluster_id = r.cluster_id AND s.kind = r.kind
 AND ts >= export_time AND ts < export_time + INTERVAL 24 HOUR
GROUP BY run_id, r.kind, export_time
