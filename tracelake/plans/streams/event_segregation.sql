SELECT output_name, record_id, trace_id, span_id, event_id, timestamp_us,
    CASE event_kind WHEN 'LOG' THEN coalesce(log_level, 'DEBUG') ELSE event_kind END AS log_level, metadata_json
FROM (
    SELECT 'start_stop' AS output_name, * FROM span_events WHERE event_kind IN ('START', 'END')
    UNION ALL SELECT 'log', * FROM span_events WHERE event_kind = 'LOG'
    UNION ALL SELECT 'metadata', * FROM span_events
    WHERE event_kind IN ('START', 'END', 'LOG') AND regexp_matches(metadata_json, '[^ \t\r\n]')
)
