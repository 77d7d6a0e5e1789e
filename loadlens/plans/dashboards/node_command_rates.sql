SELECT run_id, node, five_minutes AS bucket,
       sum(if(metric_name = 'GetTypeCmds', value, 0)) / 300 AS gets_per_s,
       sum(if(metric_name = 'SetTypeCmds', value, 0)) / 300 AS sets_per_s,
       sum(if(metric_name LIKE '%BasedCmds', value, 0)) / 300 AS typed_per_s,
       sum(value) / 300 AS ops_per_s
FROM run_node_sample WHERE is_command GROUP BY ALL
