SELECT trace_id, reason, CASE reason WHEN 'sampled' THEN 16 ELSE 1 END AS weight, n_records
FROM (
    SELECT trace_id, count(*) AS n_records, CASE WHEN bool_or(is_failure) THEN 'error'
        WHEN trace_id IN (SELECT trace_id FROM spans WHERE duration_us > 2000000) THEN 'slow'
        WHEN trace_id IN (
            SELECT trace_id FROM records GROUP BY trace_id, span_id
            HAVING bool_or(event_kind = 'START') AND NOT bool_or(event_kind = 'END')) THEN 'unfinished'
        WHEN trace_id LIKE '%0' THEN 'sampled' END AS reason
    FROM records GROUP BY trace_id
)
WHERE reason IS NOT NULL
