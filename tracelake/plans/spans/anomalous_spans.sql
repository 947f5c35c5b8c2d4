SELECT trace_id, span_id, is_placeholder, start_time IS NULL AS no_start_time, end_time IS NULL AS no_end_time,
    coalesce(n_start, 0) AS n_start, coalesce(n_stop, 0) AS n_stop
FROM anomalies
