SELECT trace_id, CASE WHEN bool_and(is_old) THEN 'archive' ELSE 'live' END AS store_name,
    epoch_us(max(received_at)) AS last_seen_us, count(*) AS n_rows, count(*) FILTER (is_old) AS n_old_rows
FROM (SELECT *, epoch_us(max(received_at) OVER ()) - epoch_us(received_at) > 3600000000 AS is_old FROM span_events)
GROUP BY trace_id
