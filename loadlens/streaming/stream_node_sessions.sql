WITH instant AS (
    SELECT node, ts, count(*) AS n,
           (ts <= lag(ts) OVER (PARTITION BY node ORDER BY ts) + INTERVAL 150 SECOND)
               IS NOT TRUE AS opens
    FROM node_sample WHERE NOT late GROUP BY node, ts
)
SELECT node, first_ts, max(ts) AS last_ts, sum(n)::BIGINT AS samples
FROM (SELECT *, max(ts) FILTER (opens) OVER (PARTITION BY node ORDER BY ts) AS first_ts
      FROM instant)
GROUP BY ALL
