WITH uploaded AS (
    SELECT false AS by_http, request_id, received_at, pos, lower(trace_id) AS trace_id, lower(span_id) AS span_id,
        event_kind, event_id, log_level, metadata_json
    FROM rpc_messages
    WHERE event_kind IS NOT NULL AND request_id NOT IN (SELECT request_id FROM rpc_messages WHERE error IS NOT NULL)
    UNION ALL
    SELECT true, request_id, received_at, pos, trace_id, span_id, event_kind, event_id, log_level, metadata_json
    FROM posted_events
), kept AS (
    SELECT *, TRY_CAST(metadata_json AS json) AS meta,
        meta ->> CASE WHEN json_exists(meta, '/trace') THEN '/trace/signal' ELSE '/trace.signal' END AS signal
    FROM uploaded
    QUALIFY row_number() OVER (
        PARTITION BY trace_id, span_id, event_id ORDER BY received_at DESC, by_http DESC, request_id DESC, pos DESC) = 1
)
SELECT trace_id, count(DISTINCT span_id) AS n_spans, count(*) AS n_events,
    count(*) FILTER (log_level IN ('ERROR', 'CRITICAL')) AS n_error_logs, count(*) FILTER (by_http) AS n_http_events,
    count(*) FILTER (event_kind = 'START' AND signal = 'START_TRACE') > 0 AS has_start,
    count(*) FILTER (event_kind = 'END' AND signal = 'END_TRACE') > 0 AS has_end
FROM kept GROUP BY trace_id
