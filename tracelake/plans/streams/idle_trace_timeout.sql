WITH idle AS (
    SELECT trace_id, received_us AS last_seen_us FROM (SELECT DISTINCT trace_id, received_us FROM records)
    QUALIFY coalesce(
        lead(received_us) OVER (PARTITION BY trace_id ORDER BY received_us) > received_us + 300000000, true)
)
SELECT i.trace_id, last_seen_us, count(*) FILTER (event_kind = 'START' AND signal = 'START_TRACE') > 0 AS has_start,
    count(*) FILTER (event_kind = 'END' AND signal = 'END_TRACE') > 0 AS has_end, count(DISTINCT span_id) AS n_spans
FROM idle i JOIN described d ON d.trace_id = i.trace_id AND d.received_us <= i.last_seen_us
GROUP BY ALL HAVING NOT (has_start AND has_end)
