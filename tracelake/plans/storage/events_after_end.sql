SELECT trace_id, span_id, event_id, event_kind, timestamp_us, end_time, timestamp_us - end_time AS overrun_us
FROM current_events JOIN spans USING (trace_id, span_id) WHERE timestamp_us > end_time
