WITH by_group AS (
    SELECT run_id, metric_name, five_minutes AS bucket, sum(value) AS group_total
    FROM run JOIN valid_sample ON group_id = cluster_id AND ts >= window_start AND ts < export_time
    WHERE namespace = 'AWS/ElastiCache' AND len(dims) = 1 GROUP BY ALL
),
by_members AS (
    SELECT run_id, metric_name, five_minutes AS bucket, sum(value) AS member_total
    FROM run_node_sample GROUP BY ALL
)
SELECT run_id, metric_name, bucket, group_total, member_total,
       CASE WHEN member_total IS NULL THEN 'group_only'
            WHEN group_total IS NULL THEN 'members_only'
            WHEN abs(group_total - member_total)
                 <= 0.01 * greatest(abs(group_total), abs(member_total)) THEN 'match'
            ELSE 'mismatch' END AS status
FROM by_group FULL JOIN by_members USING (run_id, metric_name, bucket)
WHERE metric_name IN ('CacheHits', 'CacheMisses')
