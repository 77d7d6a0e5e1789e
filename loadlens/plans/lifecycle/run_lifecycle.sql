SELECT d.* EXCLUDE (duration),
       (SELECT count(*) FROM member m JOIN node_sample USING (node)
        WHERE m.cluster_id = d.cluster_id AND ts < d.export_time
          AND ts >= d.export_time - to_minutes(greatest(d.duration, 1) + 5)) AS node_samples,
       coalesce(s.live, true) AS service_live, coalesce(c.live, true) AS cache_live
FROM derived_run d
ASOF LEFT JOIN (FROM deciding_snapshot WHERE kind = 'service') s
  ON s.cluster_id = d.cluster_id AND d.verify_time >= s.ts
ASOF LEFT JOIN (FROM deciding_snapshot WHERE kind = 'cache') c
  ON c.cluster_id = d.cluster_id AND d.verify_time >= c.ts
