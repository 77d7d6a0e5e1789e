WITH policy AS (
    SELECT log_group, max(coalesce(retention_days, 7)) AS days
    FROM (SELECT unnest(map_values(log_groups)) AS log_group, retention_days FROM runs)
    GROUP BY ALL
),
judged AS (
    SELECT log_group, message, coalesce(days, 7) AS retention_days,
           ts >= TIMESTAMP '2024-04-12' - to_days(retention_days) AS kept
    FROM log_event LEFT JOIN policy USING (log_group)
)
SELECT log_group, retention_days, count(*) FILTER (kept) AS kept_events,
       count(*) FILTER (NOT kept) AS expired_events,
       sum(if(kept, 0, strlen(message)))::BIGINT AS expired_bytes
FROM judged GROUP BY ALL
