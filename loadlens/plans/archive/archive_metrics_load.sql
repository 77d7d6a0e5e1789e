WITH datapoint AS (
    SELECT * EXCLUDE (stat, value),
           max(value) FILTER (stat = 'Average') AS average,
           max(value) FILTER (stat = 'Sum') AS total,
           max(value) FILTER (stat = 'Maximum') AS maximum,
           max(value) FILTER (stat = 'Minimum') AS minimum
    FROM good_record GROUP BY ALL
)
SELECT * EXCLUDE (n), if(n BETWEEN 1 AND 1e15, n, 1)::BIGINT AS sample_count,
       (n BETWEEN 1 AND 1e15) IS NOT TRUE AS count_estimated
FROM (SELECT *, round(total / nullif(average, 0)) AS n FROM datapoint)
