WITH marked AS (
    SELECT *, (lookup, shown_status, running) IS DISTINCT FROM
              lag((lookup, shown_status, running)) OVER in_time AS changed
    FROM resource_snapshot
    WHERE state_id IN (SELECT max(state_id) FROM resource_snapshot
                       WHERE lookup IN ('found', 'not_found') GROUP BY cluster_id, kind, ts)
    WINDOW in_time AS (PARTITION BY cluster_id, kind ORDER BY ts)
),
dated AS (
    SELECT *,
           max(ts) FILTER (changed) OVER (PARTITION BY cluster_id, kind ORDER BY ts) AS valid_from
    FROM marked
)
SELECT cluster_id, kind, valid_from,
       lead(valid_from) OVER (PARTITION BY cluster_id, kind ORDER BY valid_from) AS valid_to,
       lookup, shown_status AS status, running AS running_count, count(*) AS snapshots
FROM dated GROUP BY cluster_id, kind, valid_from, lookup, shown_status, running
