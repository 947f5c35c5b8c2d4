SELECT coalesce(event_location, '') AS event_location, coalesce(log_level, 'DEBUG') AS log_level,
    coalesce(message, '')
        .regexp_replace('[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}', '<id>', 'g')
        .regexp_replace('[0-9]+', '<n>', 'g').regexp_replace('[ \t\r\n]+', ' ', 'g').trim(' ') AS log_pattern,
    count(*) AS n_events, count(DISTINCT trace_id) AS n_traces, min(received_us) AS first_seen_us,
    min(record_id) AS example_record_id
FROM current_events WHERE event_kind = 'LOG' GROUP BY 1, 2, 3
