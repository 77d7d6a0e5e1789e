WITH saturated AS (
    SELECT run_id, node, if(metric_name = 'NetworkBytesIn', 'in', 'out') AS direction, minute,
           sum(value) AS bytes
    FROM run_node_sample WHERE metric_name IN ('NetworkBytesIn', 'NetworkBytesOut')
    GROUP BY ALL HAVING sum(value) / 60 * 8 / 1e9 > max(limit_gbps)
),
opening AS (
    SELECT run_id, node, direction, minute FROM saturated
    EXCEPT
    SELECT run_id, node, direction, minute + INTERVAL 1 MINUTE FROM saturated
)
SELECT s.run_id, s.node, s.direction, o.minute AS started_at,
       max(s.minute) + INTERVAL 1 MINUTE AS ended_at, count(*)::INT AS minutes,
       max(bytes) / 60 * 8 / 1e9 AS peak_gbps, sum(bytes) AS total_bytes
FROM saturated s ASOF JOIN opening o
  ON s.run_id = o.run_id AND s.node = o.node AND s.direction = o.direction AND s.minute >= o.minute
GROUP BY ALL
