SELECT coalesce(own_service, '') AS service_name, count(*) AS n_checked,
    count(*) FILTER (other_trace) AS n_trace_mismatch, count(*) FILTER (sent_parent IS NULL) AS n_parent_missing,
    count(*) FILTER (other_parent) AS n_parent_mismatch,
    count(*) FILTER (NOT other_trace AND NOT other_parent) AS n_clean
FROM (
    SELECT own_service, lower(t.value) <> lower(trace_id) AS other_trace, p.value AS sent_parent,
        lower(p.value) <> lower(coalesce(parent_span_id, '')) AS other_parent
    FROM records JOIN (FROM request_headers WHERE name = 'x-trace-id' AND value IS NOT NULL) t USING (record_id)
        LEFT JOIN (FROM request_headers WHERE name = 'x-parent-span-id' AND regexp_matches(value, '[^ \t\r\n]')) p
        USING (record_id)
    WHERE event_kind = 'START'
)
GROUP BY 1
