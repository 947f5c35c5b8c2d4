SELECT trace_id, span_id, arg_min(own_service, record_id) FILTER (event_kind = 'START') AS service_name,
    min(received_us) FILTER (event_kind = 'START') AS start_seen_us,
    min(received_us) FILTER (event_kind = 'END') AS end_seen_us,
    CASE WHEN end_seen_us IS NULL THEN 'never_ended' ELSE 'ended_late' END AS outcome
FROM records GROUP BY trace_id, span_id
HAVING start_seen_us IS NOT NULL AND (end_seen_us IS NULL OR end_seen_us > start_seen_us + 300000000)
