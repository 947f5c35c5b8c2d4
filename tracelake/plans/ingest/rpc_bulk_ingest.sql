SELECT request_id, count(error) = 0 AS success,
    coalesce(arg_min('span_id ' || span_id || ' is not valid, message: ' || error, pos), '') AS reply,
    count(pos) AS n_messages, CASE WHEN success THEN count(event_kind) ELSE 0 END AS n_published
FROM rpc_uploads LEFT JOIN rpc_messages USING (request_id)
WHERE rpc_name = 'UploadSpanBulk' GROUP BY request_id
