SELECT artefact, wait_minutes, count(*) AS source_rows, count(*) FILTER (missed) AS missed_rows,
       count(DISTINCT run_id) AS runs_with_data,
       count(DISTINCT run_id) FILTER (missed) AS runs_incomplete
FROM (SELECT *, ingested_at > export_time + to_minutes(wait_minutes) AS missed
      FROM artefact_row, unnest([0, 1, 5, 15, 60, 1440]) AS waits(wait_minutes))
GROUP BY ALL
