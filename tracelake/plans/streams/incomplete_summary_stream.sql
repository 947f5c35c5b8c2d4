WITH folded AS (
    SELECT trace_id, count(*) AS n_snapshots, min(start_time) AS start_time, max(end_time) AS end_time,
        arg_min(doc ->> 'traceName', snapshot_id)
            FILTER (regexp_matches(doc ->> 'traceName', '[^ \t\r\n]')) AS trace_name,
        (SELECT coalesce(string_agg(DISTINCT service_name, ',' ORDER BY service_name), '')
            FROM snapshot_nodes n WHERE n.trace_id = s.trace_id) AS service_names,
        json_extract(arg_max(doc, snapshot_id), '$.traceEventSummary') AS counts
    FROM readable_snapshots s GROUP BY trace_id
)
SELECT * EXCLUDE (counts),
    coalesce((counts ->> 'START')::bigint, 0) AS n_start, coalesce((counts ->> 'STOP')::bigint, 0) AS n_stop,
    coalesce((counts ->> 'DEBUG')::bigint, 0) AS n_debug, coalesce((counts ->> 'INFO')::bigint, 0) AS n_info,
    coalesce((counts ->> 'WARN')::bigint, 0) AS n_warn, coalesce((counts ->> 'ERROR')::bigint, 0) AS n_error,
    coalesce((counts ->> 'CRITICAL')::bigint, 0) AS n_critical, coalesce((counts ->> 'ANOMALY')::bigint, 0) AS n_anomaly
FROM folded
