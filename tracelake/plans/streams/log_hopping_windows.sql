SELECT trace_id, span_id, window_start_us, count(*) AS n_logs,
    count(*) FILTER (log_level IN ('WARN', 'ERROR', 'CRITICAL')) AS n_alerts,
    min(event_id) AS first_event_id, max(event_id) AS last_event_id, arg_max_null(message, event_id) AS last_message
FROM (
    SELECT * FROM windowed WHERE event_kind = 'LOG'
    QUALIFY record_id = max(record_id) OVER (PARTITION BY trace_id, span_id, window_start_us, event_id)
)
GROUP BY ALL
