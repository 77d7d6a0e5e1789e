WITH file AS (
    SELECT object_key, cluster_id, artefact, export_time,
           string_split(regexp_replace(body, '\n$', ''), chr(10)) AS lines
    FROM export_file WHERE object_key LIKE '%.txt' AND starts_with(body, 'LogGroup: ')
),
file_line AS (
    SELECT * EXCLUDE (lines), substr(lines[1], 11) AS log_group, unnest(lines) AS line,
           generate_subscripts(lines, 1) AS line_number
    FROM file
),
parsed AS (
    SELECT *, regexp_extract(line, '(?s)^\[(\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(?:\.\d{6})?)\] '
                                   || '\[(.*?)\] (.*)$', ['time', 'stream', 'text']) AS part,
           try_strptime(part['time'], ['%Y-%m-%dT%H:%M:%S', '%Y-%m-%dT%H:%M:%S.%f']) AS opened_at
    FROM file_line WHERE NOT starts_with(line, 'Error fetching logs from ')
),
numbered AS (
    SELECT *, count(opened_at) OVER (PARTITION BY object_key ORDER BY line_number) AS seq
    FROM parsed
)
SELECT object_key, seq, cluster_id, artefact, export_time, log_group, max(opened_at) AS ts,
       arg_min(part.stream, line_number) AS log_stream,
       string_agg(if(opened_at IS NULL, line, part.text), chr(10) ORDER BY line_number) AS message
FROM numbered WHERE seq > 0 GROUP BY ALL
