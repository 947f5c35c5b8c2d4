WITH evidence AS (
    SELECT trace_id, span_id, [0, snapshot_id, node_no] AS place, service_name, node ->> 'parentId' AS parent,
        start_time, end_time, CAST(json_extract(node, '$.events[*].eventId') AS bigint[]) AS ids
    FROM snapshot_nodes
    UNION ALL
    SELECT trace_id, span_id, [1, record_id], own_service, parent_span_id, own_start, own_end, [event_id]
    FROM records SEMI JOIN snapshot_nodes USING (trace_id)
)
SELECT trace_id, span_id, arg_min(service_name, place) AS service_name,
    coalesce(arg_min(parent, place) FILTER (regexp_matches(parent, '[^ \t\r\n]') AND parent <> 'ROOT'), 'ROOT')
        AS parent_id,
    arg_min(start_time, place) AS start_time, arg_min(end_time, place) AS end_time,
    len(list_distinct(flatten(list(ids)))) AS n_events,
    bool_or(place[1] = 0) AS in_snapshots, bool_or(place[1] = 1) AS in_events
FROM evidence GROUP BY trace_id, span_id
