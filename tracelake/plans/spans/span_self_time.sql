WITH children AS (
    SELECT p.trace_id, p.span_id, least(greatest(c.start_time, p.start_time), p.end_time) AS since,
        least(greatest(c.end_time, p.start_time), p.end_time) AS until
    FROM spans p JOIN spans c ON c.trace_id = p.trace_id AND c.parent_span_id = p.span_id AND c.span_id <> p.span_id
    WHERE p.duration_us IS NOT NULL AND c.duration_us IS NOT NULL
), stretches AS (
    SELECT trace_id, span_id, change, sum(change) OVER in_time AS n_running,
        lead(instant) OVER in_time - instant AS length
    FROM (SELECT trace_id, span_id, unnest([since, until]) AS instant, unnest([1, -1]) AS change FROM children)
    WINDOW in_time AS (PARTITION BY trace_id, span_id ORDER BY instant)
)
SELECT trace_id, span_id, duration_us, count(*) FILTER (change = 1) AS n_children,
    CAST(coalesce(sum(length) FILTER (n_running > 0), 0) AS bigint) AS covered_us, duration_us - covered_us AS self_us
FROM spans LEFT JOIN stretches USING (trace_id, span_id) WHERE duration_us IS NOT NULL
GROUP BY trace_id, span_id, duration_us
