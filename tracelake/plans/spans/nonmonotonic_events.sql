SELECT trace_id, span_id, event_id, timestamp_us,
    lag(event_id) OVER in_time AS previous_event_id, lag(timestamp_us) OVER in_time AS previous_timestamp_us
FROM current_events WHERE timestamp_us <> 0
WINDOW in_time AS (PARTITION BY trace_id, span_id ORDER BY timestamp_us, event_id)
QUALIFY event_id < previous_event_id
