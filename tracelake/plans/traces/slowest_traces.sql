SELECT action AS trace_name,
    row_number() OVER (PARTITION BY action ORDER BY end_time - start_time DESC, trace_id) AS place,
    trace_id, start_time, end_time - start_time AS duration_us, n_spans
FROM bounds JOIN (
    SELECT trace_id, coalesce(arg_min(own_name, record_id), '') AS action, count(DISTINCT span_id) AS n_spans
    FROM records GROUP BY trace_id
) USING (trace_id)
WHERE end_time >= start_time QUALIFY place <= 10
