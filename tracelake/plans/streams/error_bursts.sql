WITH windows AS (
    SELECT service_name, received_us // 300000000 * 300000000 AS window_start_us,
        count(DISTINCT (trace_id, span_id, event_id)) AS n_errors, count(DISTINCT trace_id) AS n_traces
    FROM records WHERE is_failure AND own_service IS NOT NULL GROUP BY ALL
)
SELECT w.*, CAST(coalesce(sum(p.n_errors), 0) AS bigint) AS n_previous
FROM windows w LEFT JOIN windows p ON p.service_name = w.service_name
    AND p.window_start_us >= w.window_start_us - 3600000000 AND p.window_start_us < w.window_start_us
GROUP BY ALL HAVING w.n_errors >= 3 AND w.n_errors > 3 * n_previous / 12
