SELECT service_name, n_spans, sorted[(50 * n_spans + 99) // 100] AS p50_us,
    sorted[(90 * n_spans + 99) // 100] AS p90_us,
    sorted[(99 * n_spans + 99) // 100] AS p99_us, sorted[n_spans] AS max_us
FROM (SELECT service_name, count(*) AS n_spans, list_sort(list(duration_us)) AS sorted FROM timed GROUP BY ALL)
