SELECT caller, callee, count(*) AS n_calls, count(*) FILTER (failed) AS n_failed, count(DISTINCT trace_id) AS n_traces,
    avg(duration_us) AS mean_us, max(duration_us) AS max_us
FROM calls GROUP BY ALL
