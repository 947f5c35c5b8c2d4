WITH centred AS (
    SELECT * FROM timed JOIN (
        SELECT service_name, list_sort(list(duration_us))[(count(*) + 1) // 2] AS median_us
        FROM timed GROUP BY service_name HAVING count(*) >= 20
    ) USING (service_name)
)
SELECT trace_id, span_id, service_name, duration_us, median_us, mad_us, (duration_us - median_us) / mad_us AS score
FROM centred JOIN (
    SELECT service_name, list_sort(list(abs(duration_us - median_us)))[(count(*) + 1) // 2] AS mad_us
    FROM centred GROUP BY service_name
) USING (service_name)
WHERE mad_us > 0 AND score > 10
