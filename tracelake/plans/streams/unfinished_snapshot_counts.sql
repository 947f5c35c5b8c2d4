-- For input that arrives in order, and without `tree_json`. A cut is a trace as it stood when it fell quiet.
WITH RECURSIVE cuts AS (
    SELECT trace_id, received_us AS last_seen_us, row_number() OVER (ORDER BY trace_id, received_us) AS cut
    FROM (SELECT DISTINCT trace_id, received_us FROM records)
    QUALIFY (lead(received_us) OVER (PARTITION BY trace_id ORDER BY received_us) > received_us + 300000000) IS NOT FALSE
), cut_rows AS (
    SELECT cut, d.*, record_id = max(record_id) OVER (PARTITION BY cut, span_id, event_id) AS is_current
    FROM cuts c JOIN described d ON d.trace_id = c.trace_id AND received_us <= last_seen_us
), cut_spans AS (
    SELECT cut, span_id, arg_min(own_parent, record_id) AS parent, count(DISTINCT event_id) AS n_events,
        count(own_start) > 0 AND count(*) FILTER (event_kind = 'START' AND signal = 'START_TRACE') > 0 AS opens,
        count(own_end) > 0 AND count(*) FILTER (event_kind = 'END' AND signal = 'END_TRACE') > 0 AS closes,
        count(own_start) > 0 AND count(*) FILTER (is_current AND event_kind = 'START') = 1
            AND count(own_end) > 0 AND count(*) FILTER (is_current AND event_kind = 'END') = 1 AS is_sound
    FROM cut_rows GROUP BY cut, span_id HAVING bool_or(is_bound)
), cut_nodes AS (
    FROM cut_spans
    UNION ALL BY NAME
    (SELECT cut, parent AS span_id FROM cut_spans WHERE parent IS NOT NULL EXCEPT SELECT cut, span_id FROM cut_spans)
), cut_trees AS (
    FROM cut_nodes WHERE parent IS NULL
    UNION ALL
    SELECT n.* FROM cut_trees t JOIN cut_nodes n ON n.cut = t.cut AND n.parent = t.span_id
), unfinished AS (
    SELECT cut, count(*) FILTER (is_sound IS NOT TRUE) AS n_anomaly
    FROM cut_nodes GROUP BY cut HAVING NOT (bool_or(opens) AND bool_or(closes))
), sent AS (
    SELECT cut, count(span_id) AS n_nodes, CAST(coalesce(sum(n_events), 0) AS bigint) AS n_events, n_anomaly
    FROM cuts JOIN unfinished USING (cut) LEFT JOIN cut_trees USING (cut)
    WHERE last_seen_us + 300000000 < (SELECT max(received_us) FROM records) GROUP BY cut, n_anomaly
)
SELECT trace_id, last_seen_us, CASE WHEN n_nodes IS NULL THEN 'waiting' ELSE 'sent' END AS status, sent.* EXCLUDE (cut)
FROM cuts SEMI JOIN unfinished USING (cut) LEFT JOIN sent USING (cut)
