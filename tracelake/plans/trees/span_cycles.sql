WITH RECURSIVE walks AS (
    SELECT trace_id, span_id, parent_span_id AS next_id, [span_id] AS passed
    FROM reporting ANTI JOIN tree USING (trace_id, span_id)
    UNION ALL
    SELECT w.trace_id, w.span_id, p.parent_span_id, list_append(passed, p.span_id)
    FROM walks w JOIN reporting p ON p.trace_id = w.trace_id AND p.span_id = w.next_id
    WHERE NOT list_contains(passed, next_id)
)
SELECT trace_id, span_id, list_min(passed[entry:]) AS loop_id, len(passed[entry:]) AS loop_length,
    CAST(entry - 1 AS bigint) AS hops_to_loop
FROM (SELECT *, list_position(passed, next_id) AS entry FROM walks WHERE list_contains(passed, next_id))
