WITH record AS (
    SELECT event_id, doc->>'TaskId' AS task_id,
           [if(json_type(doc, f) IN ('BIGINT', 'UBIGINT', 'DOUBLE'),
               try_cast(json_extract_string(doc, f) AS DOUBLE), NULL)
            FOR f IN ['CpuUtilized', 'CpuReserved', 'MemoryUtilized', 'MemoryReserved']] AS amount
    FROM json_event WHERE (doc->>'Type') = 'Task' AND json_type(doc, 'TaskId') = 'VARCHAR'
)
SELECT run_id, task_id, count(*) AS records, min(ts) AS first_ts, max(ts) AS last_ts,
       avg(if(amount[2] > 0, 100 * amount[1] / amount[2], NULL)) AS avg_cpu_pct,
       max(if(amount[2] > 0, 100 * amount[1] / amount[2], NULL)) AS max_cpu_pct,
       max(if(amount[4] > 0, 100 * amount[3] / amount[4], NULL)) AS max_memory_pct
FROM run_event JOIN record USING (event_id) WHERE artefact = 'container_insights' GROUP BY ALL
