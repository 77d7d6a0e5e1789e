WITH per_node AS (
    SELECT engine AS its_engine, node_type AS its_type, throughput / nodes AS ops
    FROM measured_run
    JOIN (SELECT run_id, count(DISTINCT node) AS nodes FROM run_node_sample GROUP BY ALL)
    USING (run_id)
)
SELECT ['engine_node_type', 'engine', 'node_type', 'all'][grouping(its_engine, its_type) + 1]
           AS grouped_by,
       coalesce(its_engine, '') AS engine, coalesce(its_type, '') AS node_type,
       count(*) AS run_count, avg(ops) AS mean_ops, median(ops) AS median_ops, max(ops) AS max_ops
FROM per_node GROUP BY CUBE (its_engine, its_type) HAVING count(*) > 0
