SELECT n.trace_id, n.span_id, count(*) AS n_children,
    coalesce(string_agg(DISTINCT c.service_name, ',' ORDER BY c.service_name), '') AS child_services,
    EXISTS (FROM records r WHERE r.trace_id = n.trace_id AND r.span_id = n.span_id AND event_kind = 'LOG') AS has_logs
FROM nodes n JOIN reporting c ON c.trace_id = n.trace_id AND c.parent_span_id = n.span_id
WHERE n.is_placeholder GROUP BY n.trace_id, n.span_id
