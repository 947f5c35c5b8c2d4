-- For input that arrives in order: a session has closed once its gap and the allowed lateness have both passed.
SELECT trace_id, span_id, lifecycle_seen_us, logs_seen_us, start_time, end_time,
    list_min(log_ids) AS first_log_id, list_max(log_ids) AS last_log_id, has_alert,
    greatest(lifecycle_seen_us, logs_seen_us) + 900000000 <= (SELECT max(received_us) FROM records) AS is_closed
FROM session_pairs
