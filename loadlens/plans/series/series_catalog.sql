SELECT namespace, metric_name, dims_key, label, dim_level, min(ts) AS first_ts, max(ts) AS last_ts,
       count(*) AS samples, count(*) FILTER (isfinite(value)) AS valid_samples
FROM any_sample WHERE metric_name <> '' GROUP BY ALL
