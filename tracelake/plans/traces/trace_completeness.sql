SELECT CAST(make_timestamp(arrived_us) AS date) AS arrival_day, coalesce(trace_name, '') AS trace_name,
    count(*) AS n_traces, count(*) FILTER (start_trace_count = 0) AS n_no_start,
    count(*) FILTER (end_trace_count = 0) AS n_no_end,
    count(*) FILTER (start_trace_count > 0 AND end_trace_count > 0 AND trace_incomplete) AS n_unbalanced,
    count(*) FILTER (trace_incomplete) AS n_incomplete
FROM bounds JOIN signals USING (trace_id) GROUP BY 1, 2
