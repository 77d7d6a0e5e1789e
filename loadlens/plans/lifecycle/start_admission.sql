WITH RECURSIVE decision(cluster_id, turn, outcome, deadline) AS (
    SELECT cluster_id, 0::BIGINT, NULL::VARCHAR, NULL::TIMESTAMP FROM start_rules
    UNION ALL
    SELECT s.cluster_id, s.turn,
           coalesce(refusal, if(deadline > ts + INTERVAL 1 MINUTE,
                                'already_scheduled', 'scheduled')) AS verdict,
           if(verdict = 'scheduled', date_trunc('minute', ts + to_minutes(duration)), deadline)
    FROM decision d JOIN screened_start s ON s.cluster_id = d.cluster_id AND s.turn = d.turn + 1
)
SELECT cluster_id, event_id, ts, outcome,
       if(outcome = 'scheduled', ts + to_minutes(duration), NULL) AS shutdown_time,
       if(outcome = 'scheduled', ts + to_minutes(verify_delay), NULL) AS verify_time
FROM decision JOIN screened_start USING (cluster_id, turn)
