WITH levels AS (
    SELECT service_name, instant, change, CAST(sum(change) OVER in_time AS bigint) AS n_running,
        lead(instant) OVER in_time - instant AS length
    FROM (SELECT service_name, unnest([start_time, end_time]) AS instant, unnest([1, -1]) AS change
        FROM timed WHERE duration_us > 0)
    WINDOW in_time AS (PARTITION BY service_name ORDER BY instant)
)
SELECT service_name, count(*) // 2 AS n_spans, max(n_running) AS peak_spans,
    first(instant ORDER BY n_running DESC, instant) AS peak_at_us,
    CAST(sum(length) FILTER (n_running > 0) AS bigint) AS busy_us
FROM levels GROUP BY service_name
