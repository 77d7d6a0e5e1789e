WITH raised AS (
    SELECT event_id, ts, doc->>'CacheClusterId' AS node,
           CASE WHEN json_type(doc, 'Message') = 'VARCHAR' THEN doc->>'Message' END AS warning
    FROM json_event
    WHERE (doc->>'LogLevel') = 'WARNING' AND json_type(doc, 'CacheClusterId') = 'VARCHAR'
)
SELECT w.*,
       first(value ORDER BY s.ts DESC, value DESC)
           FILTER (metric_name = 'CPUUtilization') AS cpu_pct,
       first(value ORDER BY s.ts DESC, value DESC)
           FILTER (metric_name = 'DatabaseMemoryUsagePercentage') AS memory_pct
FROM raised w
LEFT JOIN node_sample s ON s.node = w.node AND s.ts BETWEEN w.ts - INTERVAL 5 MINUTE AND w.ts
GROUP BY ALL
