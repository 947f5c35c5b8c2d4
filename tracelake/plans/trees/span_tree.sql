SELECT trace_id, span_id, coalesce(n.parent_span_id, 'ROOT') AS parent_id, n.is_placeholder,
    (SELECT count(*) FROM nodes c WHERE c.trace_id = n.trace_id AND c.parent_span_id = n.span_id) AS n_children,
    len(path) AS depth, top_span_id
FROM nodes n LEFT JOIN tree USING (trace_id, span_id)
