WITH owned AS (
    SELECT namespace, dims, list(struct_pack(window_start, export_time)) AS windows
    FROM series_owner JOIN run USING (run_id) GROUP BY ALL
)
SELECT namespace, dims_key, ts::DATE AS day,
       if(windows IS NULL, 'no_run', 'outside_window') AS reason, count(*) AS samples,
       count(DISTINCT metric_name) AS metric_count, min(ts) AS first_ts, max(ts) AS last_ts
FROM valid_sample LEFT JOIN owned USING (namespace, dims)
WHERE list_bool_or([ts >= w.window_start AND ts < w.export_time FOR w IN windows]) IS NOT TRUE
GROUP BY ALL
