WITH shared AS (
    SELECT selector_id, is_exact,
           count(*) OVER (PARTITION BY run_id, artefact, namespace, metric_name, dims) AS pickers
    FROM selector_match
)
SELECT selector_id, run_id IN (SELECT run_id FROM runs) AS known_run,
       count(pickers) AS matched_series, count(*) FILTER (is_exact) AS exact_series,
       count(*) FILTER (pickers = 1) AS sole_series
FROM selectors LEFT JOIN shared USING (selector_id) GROUP BY selector_id, run_id
