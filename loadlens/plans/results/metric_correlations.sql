WITH level AS (
    SELECT run_id, minute, metric_name, avg(value) AS mean FROM run_node_sample GROUP BY ALL
)
SELECT run_id, a.metric_name AS metric_a, b.metric_name AS metric_b, count(*) AS minutes,
       round(corr(a.mean, b.mean), 6) AS correlation
FROM level a JOIN level b USING (run_id, minute)
WHERE a.metric_name < b.metric_name GROUP BY ALL
HAVING count(*) >= 10 AND max(a.mean) - min(a.mean) > 1e-6 AND max(b.mean) - min(b.mean) > 1e-6
