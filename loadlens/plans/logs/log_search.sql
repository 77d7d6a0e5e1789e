WITH any_entry AS (
    SELECT 'live' AS origin, log_group AS log_name, log_stream,
           row_number() OVER (PARTITION BY log_group, log_stream ORDER BY ts, event_id) AS position,
           ts, message AS entry
    FROM log_event
    UNION ALL
    SELECT 'archive', object_key, '', generate_subscripts(lines, 1), NULL, unnest(lines)
    FROM (SELECT object_key, string_split(regexp_replace(body, '\n$', ''), chr(10)) AS lines
          FROM export_file WHERE object_key LIKE '%.txt')
),
shown AS (
    SELECT * FROM (
        SELECT *, regexp_matches(entry, '[Ee][Rr][Rr][Oo][Rr]|[Ww][Aa][Rr][Nn]') AS is_match
        FROM any_entry
    )
    QUALIFY bool_or(is_match) OVER (PARTITION BY origin, log_name, log_stream ORDER BY position
                                    ROWS BETWEEN 2 PRECEDING AND 2 FOLLOWING)
),
stretch AS (
    SELECT *, position - row_number() OVER (PARTITION BY origin, log_name, log_stream
                                            ORDER BY position) AS left_out
    FROM shown
)
SELECT origin, log_name, log_stream, position,
       dense_rank() OVER (PARTITION BY origin, log_name, log_stream
                          ORDER BY left_out) AS excerpt_no,
       ts, is_match, entry
FROM stretch
