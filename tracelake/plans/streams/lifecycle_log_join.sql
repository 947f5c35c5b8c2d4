SELECT trace_id, span_id, lifecycle_seen_us, logs_seen_us, start_time, end_time,
    len(log_ids) AS n_logs, len(list_distinct(bound_ids || log_ids)) AS n_events
FROM session_pairs
