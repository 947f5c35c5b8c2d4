WITH entries AS (
    SELECT snapshot_id, entry -> 'metadata' AS meta, row_number() OVER (
        PARTITION BY snapshot_id ORDER BY coalesce((node ->> 'start_id')::bigint, 0), span_id, pos, node_no) AS place
    FROM (SELECT *, unnest(node_events) AS entry, generate_subscripts(node_events, 1) AS pos FROM snapshot_nodes)
), found AS (
    SELECT snapshot_id, place, key, json_extract(meta, '/' || CASE
        WHEN json_exists(meta, '/' || split_part(key, '.', 1)) THEN replace(key, '.', '/') ELSE key END) AS value
    FROM entries, unnest(['user.id', 'user.email', 'http.request.country', 'device', 'app']) AS wanted(key)
), last_found AS (
    SELECT snapshot_id, key, arg_max(value, place) AS value FROM found
    WHERE CASE WHEN key IN ('device', 'app') THEN len(json_keys(value)) > 0
        ELSE json_type(value) NOT IN ('OBJECT', 'ARRAY') AND regexp_matches(value ->> '$', '[^ \t\r\n]') END
    GROUP BY ALL
)
SELECT trace_id, arg_max(value, snapshot_id) FILTER (key = 'user.id') ->> '$' AS user_id,
    arg_max(value, snapshot_id) FILTER (key = 'user.email') ->> '$' AS email,
    arg_max(value, snapshot_id) FILTER (key = 'http.request.country') ->> '$' AS country,
    json_value(arg_min(value, snapshot_id) FILTER (key = 'device'), '$.model') ->> '$' AS device_model,
    json_value(arg_min(value, snapshot_id) FILTER (key = 'app'), '$.version') ->> '$' AS app_version
FROM readable_snapshots LEFT JOIN last_found USING (snapshot_id) GROUP BY trace_id
