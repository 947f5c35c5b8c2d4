WITH RECURSIVE climb AS (
    SELECT trace_id, span_id, service_name, 0::bigint AS n_hops, span_id AS surfaced_span_id,
        service_name AS surfaced_service, len(lineage) = 1 AS reached_top, parent_span_id AS next_id
    FROM rooted r
    WHERE failed AND NOT EXISTS (
        FROM ancestry a WHERE a.trace_id = r.trace_id AND a.ancestor_id = r.span_id AND a.steps > 0 AND a.failed)
    UNION ALL
    SELECT c.trace_id, c.span_id, c.service_name, n_hops + 1, p.span_id, p.service_name, len(lineage) = 1,
        p.parent_span_id
    FROM climb c JOIN rooted p ON p.trace_id = c.trace_id AND p.span_id = c.next_id WHERE p.failed
)
SELECT * EXCLUDE (next_id) FROM climb QUALIFY n_hops = max(n_hops) OVER (PARTITION BY trace_id, span_id)
