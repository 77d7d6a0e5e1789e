WITH peak AS (
    SELECT node, metric_name, minute AS bucket, max(value) AS value FROM node_sample GROUP BY ALL
),
recalled AS (
    SELECT *, list(value) OVER (
        PARTITION BY node, metric_name ORDER BY bucket
        RANGE BETWEEN INTERVAL 10 MINUTE PRECEDING AND INTERVAL 1 MINUTE PRECEDING) AS history
    FROM peak
),
centred AS (
    SELECT *, (len(history) + 1) // 2 AS middle, list_sort(history)[middle] AS baseline
    FROM recalled WHERE len(history) >= 5
)
SELECT node, metric_name, bucket, value, baseline,
       list_sort([abs(v - baseline) FOR v IN history])[middle] AS spread
FROM centred WHERE spread > 0 AND abs(value - baseline) > 10 * spread
