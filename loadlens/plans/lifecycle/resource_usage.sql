WITH spell AS (
    SELECT *, lead(ts) OVER (PARTITION BY cluster_id, kind ORDER BY ts) AS until
    FROM (FROM resource_snapshot
          WHERE lookup IN ('found', 'not_found') AND kind IN ('service', 'cache')
          QUALIFY state_id = max(state_id) OVER (PARTITION BY cluster_id, kind, ts))
),
charged AS (
    SELECT * FROM spell LEFT JOIN run USING (cluster_id) WHERE live AND until IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY state_id
                               ORDER BY abs(epoch_us(export_time) - epoch_us(ts)), run_id) = 1
),
piece AS (
    SELECT coalesce(team, '') AS team, midnight::DATE AS day, kind, phase,
           if(kind = 'service', running, coalesce(shards * (replicas::BIGINT + 1), 1)) AS units,
           (epoch_us(least(until, midnight + INTERVAL 1 DAY,
                           CASE phase WHEN 'setup' THEN window_start
                                      WHEN 'test' THEN export_time END))
            - epoch_us(greatest(ts, midnight,
                                CASE phase WHEN 'test' THEN window_start
                                           WHEN 'overrun' THEN export_time END))) / 3.6e9 AS hours
    FROM charged,
         unnest(generate_series(date_trunc('day', ts)::TIMESTAMP, until, INTERVAL 1 DAY))
             d(midnight),
         unnest(if(run_id IS NULL, ['no_run'], ['setup', 'test', 'overrun'])) p(phase)
)
SELECT team, day, kind, phase, sum(hours) AS live_hours, sum(hours * units) AS unit_hours
FROM piece WHERE hours > 0 GROUP BY ALL
