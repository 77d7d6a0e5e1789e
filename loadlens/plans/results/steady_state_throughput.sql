WITH RECURSIVE trimmed(run_id, minutes, passes, rates) AS (
    SELECT run_id, count(*), 0, list(rate) FROM minute_rate GROUP BY run_id
    UNION ALL
    SELECT run_id, minutes, passes + 1,
           [r FOR r IN rates IF abs(r - centre) <= 2 * deviation + 1e-6] AS kept
    FROM (SELECT *, list_avg(rates) AS centre, list_stddev_pop(rates) AS deviation FROM trimmed)
    WHERE len(kept) < len(rates)
)
SELECT run_id, minutes, len(rates) AS kept_minutes, passes AS rounds,
       list_avg(rates) AS steady_ops, list_min(rates) AS low_ops, list_max(rates) AS high_ops
FROM trimmed QUALIFY passes = max(passes) OVER (PARTITION BY run_id)
