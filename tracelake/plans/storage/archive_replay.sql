SELECT record_id, epoch_us(received_at) AS received_us, * EXCLUDE (record_id, received_at) FROM span_events
