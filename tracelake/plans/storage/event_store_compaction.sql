SELECT trace_id, span_id, event_id, record_id, event_kind, timestamp_us, log_level, message, metadata_json,
    n_rows, n_records, was_amended
FROM current_events JOIN (
    SELECT trace_id, span_id, event_id, count(*) AS n_rows, count(DISTINCT record_id) AS n_records,
        count(DISTINCT (event_kind, timestamp_us, log_level, message, metadata_json)) > 1 AS was_amended
    FROM span_events GROUP BY ALL
) USING (trace_id, span_id, event_id)
