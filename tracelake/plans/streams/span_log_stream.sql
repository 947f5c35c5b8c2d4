SELECT trace_id, span_id, event_id, row_number() OVER (PARTITION BY trace_id, span_id ORDER BY event_id) AS pos,
    CASE event_kind WHEN 'START' THEN 'START' WHEN 'END' THEN 'STOP' ELSE coalesce(log_level, 'DEBUG') END AS log_level,
    CASE event_kind WHEN 'START' THEN 'Span Started' WHEN 'END' THEN 'Span Ended'
        ELSE coalesce(message, '') END AS message,
    meta AS metadata_json
FROM listed_events
