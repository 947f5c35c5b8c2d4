WITH attempts AS (
    SELECT *,
        (lag(failed) OVER callee AND start_time - lag(end_time) OVER callee BETWEEN 0 AND 1000000) IS TRUE AS retries
    FROM timed WHERE parent_span_id <> span_id
    WINDOW callee AS (PARTITION BY trace_id, parent_span_id, service_name ORDER BY start_time, span_id)
), chained AS (
    SELECT *, count(*) FILTER (NOT retries)
        OVER (PARTITION BY trace_id, parent_span_id, service_name ORDER BY start_time, span_id) AS chain_no
    FROM attempts
)
SELECT trace_id, first(span_id ORDER BY start_time, span_id) AS first_span_id,
    last(span_id ORDER BY start_time, span_id) AS last_span_id, parent_span_id, service_name, count(*) AS n_attempts,
    NOT last(failed ORDER BY start_time, span_id) AS recovered, max(start_time) - min(start_time) AS lost_us
FROM chained GROUP BY trace_id, parent_span_id, service_name, chain_no HAVING n_attempts > 1
