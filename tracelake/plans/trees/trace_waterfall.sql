SELECT trace_id, span_id, row_number() OVER (PARTITION BY trace_id ORDER BY path) AS line_no, len(path) AS depth,
    start_time - min(start_time) OVER (PARTITION BY trace_id) AS offset_us
FROM tree
