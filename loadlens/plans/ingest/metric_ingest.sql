SELECT ts::DATE AS day, namespace,
       CASE WHEN coalesce(metric_name, '') = '' THEN 'missing_name'
            WHEN value IS NULL THEN 'null_value'
            WHEN NOT isfinite(value) THEN 'non_finite' ELSE 'accepted' END AS verdict,
       count(*) AS samples, count(*) FILTER (late) AS late_samples
FROM any_sample GROUP BY ALL
