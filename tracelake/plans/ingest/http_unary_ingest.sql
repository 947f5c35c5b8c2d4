SELECT request_id, CASE WHEN accepted_posts.request_id IS NULL THEN 400 ELSE 200 END AS status,
    CASE status WHEN 200 THEN '' ELSE 'Invalid request' END AS reply,
    trace_id, span_id, parent_span_id, event_kind, event_id, timestamp_us, service_name, log_level
FROM http_uploads u LEFT JOIN accepted_posts USING (request_id) LEFT JOIN posted_events USING (request_id)
WHERE u.endpoint = '/uploadSpan'
