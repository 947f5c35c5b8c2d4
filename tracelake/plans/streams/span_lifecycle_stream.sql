SELECT * FROM span_sessions
