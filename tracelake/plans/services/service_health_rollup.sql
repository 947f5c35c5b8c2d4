SELECT service_name, grain, arrived_us // width * width AS period_start_us, count(*) AS n_spans,
    count(*) FILTER (failed) AS n_failed, count(duration_us) AS n_timed,
    CAST(coalesce(sum(duration_us), 0) AS bigint) AS total_us, max(duration_us) AS max_us
FROM spans, (VALUES ('minute', 60000000), ('hour', 3600000000), ('day', 86400000000)) AS grains(grain, width)
WHERE service_name IS NOT NULL GROUP BY ALL
