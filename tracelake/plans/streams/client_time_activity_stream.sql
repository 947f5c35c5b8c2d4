WITH clocked AS (
    SELECT *, timestamp_us // 1000 - received_us // 1000 AS lead_ms,
        CASE WHEN timestamp_us = 0 THEN 'unset' WHEN lead_ms > 300000 THEN 'ahead' WHEN lead_ms < -300000 THEN 'behind'
            ELSE 'good' END AS clock_state,
        CASE WHEN clock_state = 'good' THEN timestamp_us ELSE received_us END AS date_us
    FROM records
)
SELECT coalesce(own_service, '') AS service_name, clock_state,
    (date_us // 60000000 - back) * 60000000 AS window_start_us,
    count(*) AS n_records, count(*) FILTER (event_kind = 'START') AS n_starts,
    count(*) FILTER (event_kind = 'END') AS n_ends, count(*) FILTER (is_failure) AS n_error_logs
FROM clocked, range(5) AS hops(back) GROUP BY ALL
