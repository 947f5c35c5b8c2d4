SELECT trace_id, trace_name, start_time, end_time, totals.* EXCLUDE (trace_id), start_trace_count, end_trace_count,
    user_id, email, country, ip, service_names, trace_incomplete, device_model, app_version
FROM bounds JOIN totals USING (trace_id) JOIN signals USING (trace_id) JOIN clients USING (trace_id)
    LEFT JOIN descriptions USING (trace_id)
