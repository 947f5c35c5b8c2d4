SELECT trace_id, span_id, coalesce(parent_span_id, 'ROOT') AS parent_id, len(path) AS depth, is_placeholder,
    service_name, start_time, end_time, coalesce(n_events, 0) AS n_events
FROM tree
