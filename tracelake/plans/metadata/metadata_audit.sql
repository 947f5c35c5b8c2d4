SELECT DISTINCT record_id, problem, trace_id, span_id
FROM (
    SELECT record_id, CASE WHEN json_valid(metadata_json) THEN 'not_object' ELSE 'not_json' END AS problem
    FROM records WHERE meta IS NULL AND regexp_matches(metadata_json, '[^ \t\r\n]')
    UNION ALL
    SELECT record_id, 'unknown_signal' FROM key_values
    WHERE key = 'trace.signal' AND value NOT IN ('START_TRACE', 'END_TRACE')
    UNION ALL
    SELECT record_id, 'misplaced_signal' FROM described
    WHERE signal IN ('START_TRACE', 'END_TRACE') AND signal <> event_kind || '_TRACE'
    UNION ALL
    SELECT record_id, 'unknown_method' FROM key_values
    WHERE key = 'http.method' AND value NOT IN ('GET', 'POST', 'PUT', 'HEAD', 'HEADER', 'OPTIONS', 'DELETE', 'PATCH')
    UNION ALL
    SELECT record_id, 'body_too_large' FROM key_values WHERE key LIKE '%.body' AND strlen(value) > 65536
    UNION ALL
    SELECT record_id, 'body_not_json' FROM key_values WHERE key LIKE '%.body' AND NOT json_valid(value)
) JOIN records USING (record_id)
