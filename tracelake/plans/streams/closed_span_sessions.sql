-- For input that arrives in order: a session has closed once its gap and the allowed lateness have both passed.
SELECT *, last_seen_us + 900000000 <= (SELECT max(received_us) FROM records) AS is_closed FROM span_sessions
