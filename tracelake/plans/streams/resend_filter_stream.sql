-- For input that arrives in order.
WITH judged AS (
    SELECT *,
        CASE WHEN coalesce(received_us - lag(received_us) OVER versions > 300000000, true) THEN 'new'
            WHEN content IS NOT DISTINCT FROM lag(content) OVER versions THEN 'resend' ELSE 'amended' END AS verdict
    FROM (
        SELECT *, (trace_name, parent_span_id, event_kind, timestamp_us, service_name, event_location, log_level,
            message, metadata_json) AS content
        FROM records
    )
    WINDOW versions AS (PARTITION BY trace_id, span_id, event_id ORDER BY received_us, record_id)
)
SELECT record_id, trace_id, span_id, event_id, verdict,
    last_value(CASE WHEN verdict <> 'resend' THEN record_id END IGNORE NULLS)
        OVER (PARTITION BY trace_id, span_id, event_id ORDER BY received_us, record_id) AS passed_record_id,
    n_deliveries
FROM judged JOIN (SELECT record_id, count(*) AS n_deliveries FROM span_events GROUP BY ALL) USING (record_id)
