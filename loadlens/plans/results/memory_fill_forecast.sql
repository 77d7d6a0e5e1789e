SELECT run_id, node, count(*) AS samples, regr_slope(value, x) AS pct_per_minute,
       regr_intercept(value, x) AS pct_at_export,
       CASE WHEN pct_per_minute > 0.001 THEN greatest(0, (100 - pct_at_export) / pct_per_minute)
       END AS minutes_to_full
FROM (SELECT *, (epoch_us(ts) - epoch_us(export_time)) / 6e7 AS x FROM run_node_sample)
WHERE metric_name = 'DatabaseMemoryUsagePercentage' AND value < 100
GROUP BY run_id, node HAVING count(DISTINCT ts) >= 3 AND count(DISTINCT value) >= 2
