SELECT a.trace_id, a.span_id, max(s.start_time) AS adjusted_start,
    a.end_time + adjusted_start - a.start_time AS adjusted_end, adjusted_start - a.start_time AS shift_us
FROM ancestry a JOIN spans s ON s.trace_id = a.trace_id AND s.span_id = a.ancestor_id
WHERE a.start_time IS NOT NULL GROUP BY a.trace_id, a.span_id, a.start_time, a.end_time
