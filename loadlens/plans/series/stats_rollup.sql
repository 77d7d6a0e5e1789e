SELECT period_s, namespace, metric_name, dims_key, unit,
       time_bucket(to_seconds(period_s), ts) AS bucket, count(DISTINCT minute)::INT AS minutes,
       count(*) AS sample_count, sum(value) AS total, avg(value) AS average,
       min(value) AS minimum, max(value) AS maximum
FROM valid_sample, (VALUES (300), (3600)) AS tiers(period_s) GROUP BY ALL
