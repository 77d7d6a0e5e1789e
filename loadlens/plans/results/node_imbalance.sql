WITH working AS (
    SELECT run_id, node, sum(value) AS done FROM run_node_sample WHERE is_command
    GROUP BY ALL HAVING sum(value) > 0
)
SELECT run_id, count(*) AS working_nodes, first(node ORDER BY done DESC, node) AS busiest_node,
       max(done) / sum(done) AS busiest_share, max(done) / avg(done) AS max_over_mean,
       max(done) / min(done) AS max_over_min
FROM working GROUP BY run_id HAVING count(*) >= 2
