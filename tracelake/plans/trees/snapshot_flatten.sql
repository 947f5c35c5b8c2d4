SELECT snapshot_id, node_no, trace_id, span_id, enclosing_id AS parent_id, len(path) AS depth, service_name,
    start_time, end_time, len(node_events) AS n_events
FROM snapshot_nodes
