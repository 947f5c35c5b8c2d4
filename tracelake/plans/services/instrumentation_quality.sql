SELECT coalesce(s.service_name, '') AS service_name, count(*) AS n_spans,
    count(*) FILTER (s.start_time IS NULL) AS n_no_start, count(*) FILTER (s.end_time IS NULL) AS n_no_end,
    count(*) FILTER (s.end_time < s.start_time) AS n_backwards,
    count(*) FILTER (s.parent_span_id IS NOT NULL AND p.span_id IS NULL) AS n_orphans,
    count(*) FILTER (s.start_time < p.start_time) AS n_before_parent,
    count(*) FILTER (n_records > s.n_events) AS n_resent
FROM spans s JOIN (SELECT trace_id, span_id, count(*) AS n_records FROM records GROUP BY ALL) USING (trace_id, span_id)
    LEFT JOIN spans p ON p.trace_id = s.trace_id AND p.span_id = s.parent_span_id
GROUP BY 1
