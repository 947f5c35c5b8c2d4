SELECT request_id, pos, lower(trace_id) AS trace_id, lower(span_id) AS span_id,
    CASE WHEN regexp_matches(parent_span_id, '[^ \t\r\n]') THEN lower(parent_span_id) END AS parent_span_id,
    event_kind, event_id, record_key, nullif(timestamp_us, 0) AS timestamp_us,
    CASE WHEN regexp_matches(service_name, '[^ \t\r\n]') THEN service_name END AS service_name,
    CASE WHEN regexp_matches(metadata_json, '[^ \t\r\n]') THEN metadata_json END AS metadata_json,
    log_level, CASE WHEN event_kind = 'START' THEN epoch_us(received_at) END AS ref_number
FROM rpc_messages WHERE event_kind IS NOT NULL
