SELECT arrival_day, route, CAST(sum(n) AS bigint) AS n_rows, count(*) AS n_traces, max(n) AS largest_trace_rows,
    sum(n) / sum(sum(n)) OVER (PARTITION BY arrival_day) AS day_share
FROM (
    SELECT CAST(make_timestamp(epoch_us(received_at)) AS date) AS arrival_day, unicode(trace_id || '_') % 4 AS route,
        trace_id, count(*) AS n
    FROM span_events GROUP BY ALL
)
GROUP BY arrival_day, route
