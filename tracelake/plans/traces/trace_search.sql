SELECT * FROM (
    SELECT trace_id, count(*) AS n_matching_spans, max(duration_us) AS slowest_us
    FROM spans WHERE service_name = 'catalog-api' AND duration_us >= 20000 GROUP BY trace_id
) JOIN (
    SELECT trace_id, count(DISTINCT (span_id, event_id)) AS n_matching_logs,
        arg_min(message, record_id) AS first_message
    FROM records WHERE event_kind = 'LOG' AND regexp_matches(message, '[tT][iI][mM][eE][oO][uU][tT]') GROUP BY trace_id
) USING (trace_id)
