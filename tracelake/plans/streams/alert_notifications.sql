SELECT trace_id, span_id, event_id, record_id, log_level,
    CASE log_level WHEN 'WARN' THEN 2 WHEN 'ERROR' THEN 3 ELSE 4 END AS severity,
    service_name, event_location, message, received_us AS raised_us
FROM records WHERE event_kind = 'LOG' AND log_level IN ('WARN', 'ERROR', 'CRITICAL')
QUALIFY record_id = min(record_id) OVER (PARTITION BY trace_id, span_id, event_id)
