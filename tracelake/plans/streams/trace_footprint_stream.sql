WITH seen AS (
    SELECT trace_id, window_start_us, span_id, arg_min(own_parent, record_id) AS parent,
        bool_or(event_kind = 'START') AND NOT bool_or(event_kind = 'END') AS is_open
    FROM windowed GROUP BY ALL
)
SELECT s.trace_id, s.window_start_us, count(*) AS n_spans,
    count(DISTINCT s.parent) FILTER (p.span_id IS NULL) AS n_placeholders,
    n_placeholders + count(*) FILTER (s.parent IS NULL) AS n_top, count(*) FILTER (s.is_open) AS n_open
FROM seen s
    LEFT JOIN seen p ON p.trace_id = s.trace_id AND p.window_start_us = s.window_start_us AND p.span_id = s.parent
GROUP BY s.trace_id, s.window_start_us
