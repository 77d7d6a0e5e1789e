SELECT cluster_id, kind, state_id, ts, lookup, running AS running_count, desired AS desired_count,
       shown_status AS status,
       max(ts) FILTER (lookup = 'found') OVER (PARTITION BY cluster_id, kind) AS last_found_at
FROM resource_snapshot
QUALIFY row_number() OVER (PARTITION BY cluster_id, kind ORDER BY ts DESC, state_id DESC) = 1
