SELECT call_path, count(*) AS n_spans, count(DISTINCT trace_id) AS n_traces,
    CAST(coalesce(sum(duration_us), 0) AS bigint) AS total_us
FROM (
    SELECT a.trace_id, a.span_id, a.duration_us,
        string_agg(coalesce(s.service_name, '?'), ';' ORDER BY steps DESC) AS call_path
    FROM ancestry a JOIN spans s ON s.trace_id = a.trace_id AND s.span_id = a.ancestor_id GROUP BY ALL
)
GROUP BY call_path
