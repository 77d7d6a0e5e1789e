SELECT namespace, metric_name, dims_key, unit, minute AS bucket, count(*) AS sample_count,
       sum(value) AS total, avg(value) AS average, min(value) AS minimum, max(value) AS maximum,
       max(CASE WHEN ingested_at < TIMESTAMP '2024-03-19' THEN 1
                WHEN ingested_at < TIMESTAMP '2024-04-01' THEN 2 ELSE 3 END) AS last_batch
FROM valid_sample GROUP BY ALL
