SELECT artefact,
       regexp_replace(regexp_extract(message, '^[^\r\n]*'),
                      '[A-Za-z0-9.-]*[0-9][A-Za-z0-9.-]*', '#', 'g') AS pattern,
       count(DISTINCT event_id) AS event_count, count(DISTINCT run_id) AS run_count,
       min(ts) AS first_ts, max(ts) AS last_ts
FROM run_event GROUP BY ALL
