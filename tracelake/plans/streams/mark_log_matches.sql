-- For input that arrives in order. A match is final once its session has closed, and a lone mark once no session that
-- could still close lies within its reach.
SELECT record_id, trace_id, span_id, received_us AS marked_us, logs_first_us, logs_last_us, n_logs,
    coalesce(logs_last_us + 900000000, received_us + 1200000000) <= (SELECT max(received_us) FROM records) AS is_closed
FROM matched_marks
