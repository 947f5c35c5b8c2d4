SELECT b.record_id, b.trace_id, b.span_id, b.event_id, b.event_kind,
    count(DISTINCT l.event_id) AS n_logs, min(l.event_id) AS first_log_id, max(l.event_id) AS last_log_id
FROM records b LEFT JOIN records l ON l.trace_id = b.trace_id AND l.span_id = b.span_id AND l.event_kind = 'LOG'
    AND l.received_us BETWEEN b.received_us - 300000000 AND b.received_us + 300000000
WHERE b.is_bound GROUP BY ALL
