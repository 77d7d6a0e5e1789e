SELECT five_minutes AS bucket, unit, count(*) AS sample_count, sum(value) AS total,
       avg(value) AS average, min(value) AS minimum, max(value) AS maximum
FROM valid_sample
WHERE namespace = 'AWS/ElastiCache' AND metric_name = 'CPUUtilization' AND len(dims) = 0
GROUP BY ALL
