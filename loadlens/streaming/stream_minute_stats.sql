SELECT namespace, metric_name, dims_key, unit, minute AS bucket, count(*) AS sample_count,
       avg(value) AS average, sum(value) AS total, max(value) AS maximum, min(value) AS minimum
FROM valid_sample WHERE NOT late GROUP BY ALL
