WITH alerting AS (
    SELECT trace_id, path FROM tree
        SEMI JOIN (FROM records WHERE event_kind = 'LOG' AND log_level = 'CRITICAL') USING (trace_id, span_id)
)
SELECT trace_id, span_id, coalesce(parent_span_id, 'ROOT') AS parent_id, len(path) AS depth, is_placeholder,
    service_name, start_time, end_time
FROM tree t WHERE EXISTS (FROM alerting a WHERE a.trace_id = t.trace_id AND t.path[:len(a.path)] = a.path)
