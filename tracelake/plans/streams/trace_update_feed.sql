WITH commits AS (SELECT DISTINCT trace_id, (received_us // 10000000 + 1) * 10000000 AS commit_us FROM records),
so_far AS (
    SELECT c.trace_id, commit_us, span_id, count(DISTINCT event_id) AS n_events,
        bool_or(event_kind = 'START') AND NOT bool_or(event_kind = 'END') AS is_open
    FROM commits c JOIN records r ON r.trace_id = c.trace_id AND r.received_us < c.commit_us GROUP BY ALL
)
SELECT trace_id, commit_us, row_number() OVER (PARTITION BY trace_id ORDER BY commit_us) AS version_no,
    count(*) AS n_spans, CAST(sum(n_events) AS bigint) AS n_events, count(*) FILTER (is_open) AS n_open_spans
FROM so_far GROUP BY trace_id, commit_us
