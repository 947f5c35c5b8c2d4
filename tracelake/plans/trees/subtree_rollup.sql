SELECT trace_id, ancestor_id AS span_id, count(*) AS n_spans, count(*) FILTER (failed) AS n_failed,
    count(DISTINCT service_name) AS n_services, max(steps) AS height
FROM ancestry GROUP BY trace_id, ancestor_id
