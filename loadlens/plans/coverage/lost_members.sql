SELECT run_id, node, 'unlisted' AS finding, count(*) AS samples
FROM run JOIN node_sample ON ts >= window_start AND ts < export_time
WHERE starts_with(node, cluster_id)
  AND regexp_full_match(substr(node, length(cluster_id) + 1), '(-[0-9]{4})?-[0-9]{3}')
  AND NOT EXISTS (FROM member m WHERE m.cluster_id = run.cluster_id AND m.node = node_sample.node)
GROUP BY ALL
UNION ALL
SELECT run_id, node, 'silent', 0
FROM run JOIN member USING (cluster_id) ANTI JOIN run_node_sample USING (run_id, node)
