SELECT trace_id, trace_name, start_time, end_time, end_time - start_time AS duration_us,
    duration_us IS NOT NULL AS is_complete
FROM bounds
