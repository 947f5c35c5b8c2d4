SELECT u.request_id, m.is_missing IS FALSE AND error IS NULL AS success,
    CASE WHEN m.is_missing IS FALSE THEN coalesce(error, '') ELSE 'Span object is null' END AS reply,
    CASE WHEN success AND event_kind IS NOT NULL THEN m.record_key END AS record_key,
    CASE WHEN success AND event_kind IS NOT NULL THEN unicode(m.record_key) % 4 END AS route
FROM rpc_uploads u LEFT JOIN rpc_messages m ON m.request_id = u.request_id AND pos = 0
WHERE rpc_name = 'UploadSpan'
