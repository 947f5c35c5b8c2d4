SELECT trace_name, coalesce(shape, '') AS shape, count(*) AS n_traces, count(*) FILTER (failed) AS n_failed,
    count(*) / sum(count(*)) OVER (PARTITION BY trace_name) AS name_share, min(trace_id) AS example_trace_id
FROM (
    SELECT trace_id, coalesce(arg_min(own_name, record_id), '') AS trace_name, bool_or(is_failure) AS failed
    FROM records GROUP BY trace_id
) LEFT JOIN (
    SELECT trace_id, string_agg(written, ',' ORDER BY written) AS shape
    FROM (SELECT DISTINCT trace_id, caller || '>' || callee AS written FROM calls) GROUP BY trace_id
) USING (trace_id)
GROUP BY 1, 2
