WITH moments AS (
    SELECT trace_id, span_id, arg_min(own_parent, record_id) AS parent_span_id,
        min(record_id) FILTER (is_bound) AS joined, min(record_id) FILTER (own_parent IS NOT NULL) AS named
    FROM records GROUP BY ALL
)
SELECT s.trace_id, s.span_id, s.parent_span_id, s.named > s.joined AS moved_from_root,
    (p.joined > attaching.record_id) IS TRUE AS waited_for_parent,
    CASE WHEN waited_for_parent THEN joining.received_us - attaching.received_us END AS wait_us
FROM moments s JOIN records attaching ON attaching.record_id = greatest(s.joined, s.named)
    LEFT JOIN moments p ON p.trace_id = s.trace_id AND p.span_id = s.parent_span_id
    LEFT JOIN records joining ON joining.record_id = p.joined
WHERE s.joined IS NOT NULL AND s.named IS NOT NULL AND (moved_from_root OR waited_for_parent)
