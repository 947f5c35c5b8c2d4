SELECT trace_id, span_id, service_name, parent_span_id, trace_name, start_time, end_time, start_id,
    end_time - start_time AS duration_us, n_events
FROM spans
