SELECT record_id, error_message IS NULL AS is_valid, error_message
FROM (
    SELECT record_id, '[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}' AS id_form,
        CASE WHEN NOT regexp_matches(span_id, '[^ \t\r\n]') THEN 'invalid span_id'
            WHEN NOT regexp_full_match(span_id, id_form) THEN 'span_id format is invalid'
            WHEN NOT regexp_full_match(trace_id, id_form) THEN 'trace_id is not valid'
            WHEN NOT regexp_full_match(own_parent, id_form) THEN 'parent span id format is invalid'
            WHEN abs(timestamp_us // 1000 - received_us // 1000) > 300000 THEN 'please verify system time'
            WHEN event_kind = 'START' AND own_service IS NULL THEN 'service name is invalid' END AS error_message
    FROM records
)
