SELECT trace_id, span_id, s.service_name, s.parent_span_id, start_time, end_time,
    min(arrival_day) AS first_day, max(arrival_day) AS last_day, count(DISTINCT arrival_day) AS n_loads
FROM spans s JOIN records USING (trace_id, span_id) GROUP BY ALL
