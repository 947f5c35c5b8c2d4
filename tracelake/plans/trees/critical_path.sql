WITH RECURSIVE lasting AS (SELECT * FROM spans WHERE duration_us > 0),
picks AS (
    SELECT trace_id, span_id AS parent_id, start_time AS earliest, end_time AS cursor_at, NULL::varchar AS span_id,
        0::bigint AS duration_us
    FROM lasting
    UNION ALL
    SELECT p.trace_id, p.parent_id, p.earliest, c.start_time, c.span_id, c.duration_us
    FROM picks p JOIN lasting c ON c.trace_id = p.trace_id AND c.parent_span_id = p.parent_id
    WHERE c.start_time >= p.earliest AND c.end_time <= p.cursor_at
    QUALIFY row_number() OVER (PARTITION BY p.trace_id, p.parent_id ORDER BY c.end_time DESC, c.span_id) = 1
), critical AS (
    SELECT trace_id, span_id, span_id AS top_span_id, 1::bigint AS depth, duration_us
    FROM lasting WHERE parent_span_id IS NULL
    UNION ALL
    SELECT p.trace_id, p.span_id, top_span_id, depth + 1, p.duration_us
    FROM critical c JOIN picks p ON p.trace_id = c.trace_id AND p.parent_id = c.span_id WHERE p.span_id IS NOT NULL
)
SELECT c.trace_id, c.span_id, top_span_id, depth, CAST(max(c.duration_us) - sum(p.duration_us) AS bigint) AS own_us
FROM critical c JOIN picks p ON p.trace_id = c.trace_id AND p.parent_id = c.span_id GROUP BY ALL
