WITH requests AS (
    SELECT frame_id, connection_id, coalesce(control_request.request_type, 'AUTH') AS request_type,
        TRY_CAST(control_request.json_string AS json) -> 'auth_token' AS token
    FROM stream_frames WHERE control_request IS NOT NULL
)
SELECT f.frame_id, f.connection_id,
    CASE WHEN bool_or(request_type = 'END_STREAM') THEN 'closed'
        WHEN bool_or(request_type = 'AUTH' AND json_type(token) = 'VARCHAR'
            AND regexp_matches(token ->> '$', '[^ \t\r\n]')) IS NOT TRUE THEN 'unauthenticated'
        WHEN m.start_event IS NULL AND m.end_event IS NULL AND m.log_event IS NULL THEN 'no_event'
        ELSE 'published' END AS verdict,
    CASE WHEN verdict = 'published' THEN concat(lower(m.trace_context.trace_id), '_', lower(m.span_id), '_', coalesce(
        CASE WHEN m.start_event IS NOT NULL THEN m.start_event.event_id
            WHEN m.end_event IS NOT NULL THEN m.end_event.event_id ELSE m.log_event.event_id END, 0)) END AS record_key
FROM (SELECT frame_id, connection_id, span_data AS m FROM stream_frames WHERE span_data IS NOT NULL) f
    LEFT JOIN requests r ON r.connection_id = f.connection_id AND r.frame_id < f.frame_id
GROUP BY f.frame_id, f.connection_id, m
