SELECT trace_id, start_time, end_time, trace_name, service_names, start_trace_count, end_trace_count, trace_incomplete
FROM bounds JOIN signals USING (trace_id) WHERE start_time IS NOT NULL AND end_time IS NOT NULL
