WITH releases AS (
    SELECT service_name, service_version, count(*) AS n_spans, count(*) FILTER (failed) / count(*) AS failure_rate,
        list_sort(list(duration_us))[(count(*) + 1) // 2] AS median_us, min(arrived_us) AS arrived_us
    FROM timed JOIN (
        SELECT trace_id, span_id, arg_min(said['service.version'], record_id) AS service_version
        FROM described GROUP BY ALL
    ) USING (trace_id, span_id)
    WHERE service_version IS NOT NULL GROUP BY service_name, service_version
)
SELECT * EXCLUDE (arrived_us), lag(service_version) OVER in_turn AS previous_version,
    lag(failure_rate) OVER in_turn AS previous_failure_rate,
    median_us / nullif(lag(median_us) OVER in_turn, 0) AS median_ratio
FROM releases WINDOW in_turn AS (PARTITION BY service_name ORDER BY arrived_us, service_version)
