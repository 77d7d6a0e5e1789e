SELECT namespace, metric_name, dim_level, five_minutes AS bucket,
       count(DISTINCT dims_key) AS series_count, count(*) AS sample_count, sum(value) AS total,
       avg(value) AS average, min(value) AS minimum, max(value) AS maximum
FROM valid_sample GROUP BY ALL
