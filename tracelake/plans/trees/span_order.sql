SELECT trace_id, span_id, coalesce(parent_span_id, 'ROOT') AS parent_id, rank AS child_rank,
    row_number() OVER (PARTITION BY trace_id ORDER BY coalesce(start_id, 0), span_id) AS list_pos
FROM tree
