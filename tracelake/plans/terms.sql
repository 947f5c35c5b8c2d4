-- The terms in which the jobs' results are stated, in DuckDB SQL over the input tables.
WITH RECURSIVE
-- Each record once; `meta` is its metadata if that is a JSON object.
records AS (
    SELECT *, epoch_us(received_at) AS received_us, CAST(make_timestamp(epoch_us(received_at)) AS date) AS arrival_day,
        event_kind IN ('START', 'END') AS is_bound,
        coalesce(event_kind = 'LOG' AND log_level IN ('ERROR', 'CRITICAL'), false) AS is_failure,
        CASE WHEN regexp_matches(service_name, '[^ \t\r\n]') THEN service_name END AS own_service,
        CASE WHEN regexp_matches(parent_span_id, '[^ \t\r\n]') THEN parent_span_id END AS own_parent,
        CASE WHEN regexp_matches(trace_name, '[^ \t\r\n]') THEN trace_name END AS own_name,
        CASE WHEN event_kind = 'START' THEN nullif(timestamp_us, 0) END AS own_start,
        CASE WHEN event_kind = 'END' THEN nullif(timestamp_us, 0) END AS own_end,
        CASE WHEN event_kind = 'START' THEN nullif(ref_number, 0) END AS own_stamp,
        CASE WHEN json_type(TRY_CAST(metadata_json AS json)) = 'OBJECT' THEN metadata_json END AS meta
    FROM (SELECT DISTINCT * FROM span_events)
),
-- Each documented metadata key that a record has, nested or flat.
key_values AS (
    SELECT *, CASE WHEN json_type(found) NOT IN ('OBJECT', 'ARRAY', 'NULL') THEN found ->> '$' END AS value
    FROM (
        SELECT record_id, key, json_exists(meta, '/' || split_part(key, '.', 1)) AS nested,
            json_extract(meta, '/' || CASE WHEN nested THEN replace(key, '.', '/') ELSE key END) AS found
        FROM records, unnest([
            'trace.signal', 'service.os', 'service.version', 'service.platform', 'user.id', 'user.email',
            'http.method', 'http.content_type', 'http.status_code', 'http.url', 'http.request.body',
            'http.response.body', 'http.request.ip', 'http.request.country', 'http.request.headers',
            'http.response.content_length', 'http.response.headers', 'app.identifier', 'app.buildNo', 'app.version',
            'app.minOSVersion', 'app.targetOSVersion', 'device.os', 'device.osVersion', 'device.model',
            'device.manufacturer', 'device.id', 'android.activity', 'android.fragment', 'android.service'
        ]) AS documented(key)
        WHERE meta IS NOT NULL
    )
    WHERE found IS NOT NULL
),
-- The first request header of each lower-cased name; `value` is null unless it is a string.
request_headers AS (
    SELECT record_id, nested, lower(h.key) AS name, CASE WHEN h.type = 'VARCHAR' THEN h.value ->> '$' END AS value
    FROM (SELECT * FROM key_values WHERE key = 'http.request.headers' AND json_type(found) = 'OBJECT') AS k,
        json_each(k.found) AS h
    QUALIFY row_number() OVER (PARTITION BY record_id, lower(h.key) ORDER BY h.id) = 1
),
-- The records with `said`, a map of their non-blank metadata values.
described AS (
    SELECT *, said['trace.signal'] AS signal
    FROM records LEFT JOIN (
        SELECT record_id, map(list(key), list(value)) AS said
        FROM key_values WHERE regexp_matches(value, '[^ \t\r\n]') GROUP BY record_id
    ) USING (record_id)
),
current_events AS (
    SELECT * FROM described QUALIFY record_id = max(record_id) OVER (PARTITION BY trace_id, span_id, event_id)
),
-- arg_min passes over null values, so it gives the first that is set.
spans AS (
    SELECT *, CASE WHEN end_time >= start_time THEN end_time - start_time END AS duration_us
    FROM (
        SELECT trace_id, span_id,
            arg_min(own_service, record_id) AS service_name, arg_min(own_parent, record_id) AS parent_span_id,
            arg_min(own_name, record_id) AS trace_name, min(record_id) FILTER (own_name IS NOT NULL) AS named_at,
            arg_min(own_start, record_id) AS start_time, arg_min(own_end, record_id) AS end_time,
            arg_min(own_stamp, record_id) AS start_id, count(DISTINCT event_id) AS n_events,
            min(received_us) AS arrived_us, bool_or(is_bound) AS reports, bool_or(is_failure) AS failed,
            count(*) FILTER (event_kind = 'START' AND signal = 'START_TRACE') > 0 AS opens,
            count(*) FILTER (event_kind = 'END' AND signal = 'END_TRACE') > 0 AS closes
        FROM described GROUP BY trace_id, span_id
    )
),
reporting AS (SELECT * FROM spans WHERE reports),
timed AS (SELECT * FROM spans WHERE service_name IS NOT NULL AND duration_us IS NOT NULL),
nodes AS (
    SELECT *, false AS is_placeholder FROM reporting
    UNION ALL BY NAME
    SELECT *, true AS is_placeholder FROM (
        SELECT trace_id, parent_span_id AS span_id FROM reporting WHERE parent_span_id IS NOT NULL
        EXCEPT SELECT trace_id, span_id FROM reporting
    )
),
-- The nodes that reach ROOT; `path` holds the ranks among siblings from the top down.
ranked_nodes AS (
    SELECT *,
        row_number() OVER (PARTITION BY trace_id, parent_span_id ORDER BY coalesce(start_time, 0), span_id) AS rank
    FROM nodes
),
tree AS (
    SELECT *, span_id AS top_span_id, [rank] AS path FROM ranked_nodes WHERE parent_span_id IS NULL
    UNION ALL
    SELECT n.*, t.top_span_id, list_append(t.path, n.rank)
    FROM tree t JOIN ranked_nodes n ON n.trace_id = t.trace_id AND n.parent_span_id = t.span_id
),
-- All spans that reach a top span, with the ids from that top down to themselves.
rooted AS (
    SELECT *, [span_id] AS lineage FROM spans s
    WHERE NOT EXISTS (SELECT 1 FROM spans p WHERE p.trace_id = s.trace_id AND p.span_id = s.parent_span_id)
    UNION ALL
    SELECT s.*, list_append(r.lineage, s.span_id)
    FROM rooted r JOIN spans s ON s.trace_id = r.trace_id AND s.parent_span_id = r.span_id
),
-- Each rooted span with itself and each of its ancestors.
ancestry AS (
    SELECT * EXCLUDE (lineage), unnest(lineage) AS ancestor_id, len(lineage) - generate_subscripts(lineage, 1) AS steps
    FROM rooted
),
calls AS (
    SELECT s.*, p.service_name AS caller, s.service_name AS callee
    FROM spans s JOIN spans p ON p.trace_id = s.trace_id AND p.span_id = s.parent_span_id AND p.span_id <> s.span_id
    WHERE p.service_name IS NOT NULL AND s.service_name IS NOT NULL
),
service_links AS (SELECT caller, callee, count(*) AS weight FROM calls WHERE caller <> callee GROUP BY ALL),
counters AS (
    SELECT trace_id, span_id,
        count(*) FILTER (event_kind = 'START') AS n_start, count(*) FILTER (event_kind = 'END') AS n_stop,
        count(*) FILTER (event_kind = 'LOG' AND coalesce(log_level, 'DEBUG') = 'DEBUG') AS n_debug,
        count(*) FILTER (event_kind = 'LOG' AND log_level = 'INFO') AS n_info,
        count(*) FILTER (event_kind = 'LOG' AND log_level = 'WARN') AS n_warn,
        count(*) FILTER (event_kind = 'LOG' AND log_level = 'ERROR')
            + CAST(n_start = 0 OR n_start <> n_stop AS int) AS n_error,
        count(*) FILTER (event_kind = 'LOG' AND log_level = 'CRITICAL') AS n_critical,
        count(*) FILTER (event_kind = 'START' AND signal = 'START_TRACE') AS n_start_trace,
        count(*) FILTER (event_kind = 'END' AND signal = 'END_TRACE') AS n_end_trace
    FROM current_events SEMI JOIN reporting USING (trace_id, span_id) GROUP BY trace_id, span_id
),
anomalies AS (
    SELECT * FROM nodes LEFT JOIN counters USING (trace_id, span_id)
    WHERE start_time IS NULL OR end_time IS NULL OR n_start <> 1 OR n_stop <> 1
),
totals AS (
    SELECT trace_id, CAST(sum(COLUMNS('^n_(start|stop|debug|info|warn|error|critical)$')) AS bigint),
        (SELECT count(*) FROM anomalies a WHERE a.trace_id = c.trace_id) AS n_anomaly
    FROM counters c GROUP BY trace_id
),
bounds AS (
    SELECT trace_id, arg_min(trace_name, named_at) AS trace_name, min(start_time) FILTER (opens) AS start_time,
        max(end_time) FILTER (closes) AS end_time, min(arrived_us) AS arrived_us,
        coalesce(string_agg(DISTINCT service_name, ',' ORDER BY service_name), '') AS service_names
    FROM reporting GROUP BY trace_id
),
-- The current events of reporting spans, with their place in the trace.
listed_events AS (
    SELECT e.*, row_number() OVER (PARTITION BY trace_id ORDER BY coalesce(start_id, 0), span_id, event_id) AS place
    FROM current_events e JOIN reporting USING (trace_id, span_id)
),
signals AS (
    SELECT trace_id, count(*) FILTER (signal = 'START_TRACE') AS start_trace_count,
        count(*) FILTER (signal = 'END_TRACE') AS end_trace_count,
        start_trace_count = 0 OR end_trace_count = 0 OR start_trace_count <> end_trace_count AS trace_incomplete
    FROM listed_events GROUP BY trace_id
),
clients AS (
    SELECT trace_id, arg_max(said['user.id'], place) AS user_id, arg_max(said['user.email'], place) AS email,
        arg_max(said['http.request.country'], place) AS country,
        arg_max(nullif(coalesce(trim(split_part(h.value, ',', 1), E' \t\r\n'), said['http.request.ip']), ''),
            place) AS ip
    FROM listed_events e
        LEFT JOIN (SELECT * FROM request_headers WHERE nested AND name = 'x-forwarded-for') h USING (record_id)
    GROUP BY trace_id
),
descriptions AS (
    SELECT trace_id, json_value(device, '$.id') ->> '$' AS device_id, json_value(device, '$.os') ->> '$' AS device_os,
        json_value(device, '$.osVersion') ->> '$' AS device_os_version,
        json_value(device, '$.model') ->> '$' AS device_model,
        json_value(device, '$.manufacturer') ->> '$' AS device_manufacturer,
        json_value(app, '$.identifier') ->> '$' AS app_identifier, json_value(app, '$.version') ->> '$' AS app_version,
        json_value(app, '$.buildNo') ->> '$' AS app_build_no
    FROM (
        SELECT trace_id,
            arg_max(json_extract(meta, '$.device'), place) FILTER (len(json_keys(meta, '$.device')) > 0) AS device,
            arg_max(json_extract(meta, '$.app'), place) FILTER (len(json_keys(meta, '$.app')) > 0) AS app
        FROM listed_events GROUP BY trace_id
    )
    WHERE device IS NOT NULL OR app IS NOT NULL
),
-- Records numbered by five-minute session: of their span, and of their side (start/end or log) of it.
sessioned AS (
    SELECT *, sum(span_cut) OVER (PARTITION BY trace_id, span_id ORDER BY received_us) AS span_session,
        sum(side_cut) OVER (PARTITION BY trace_id, span_id, is_bound ORDER BY received_us) AS side_session
    FROM (
        SELECT *,
            CASE WHEN received_us - lag(received_us) OVER (PARTITION BY trace_id, span_id ORDER BY received_us)
                > 300000000 THEN 1 ELSE 0 END AS span_cut,
            CASE WHEN received_us - lag(received_us)
                OVER (PARTITION BY trace_id, span_id, is_bound ORDER BY received_us)
                > 300000000 THEN 1 ELSE 0 END AS side_cut
        FROM records
    )
),
span_sessions AS (
    SELECT trace_id, span_id, min(received_us) AS first_seen_us, max(received_us) AS last_seen_us,
        arg_min(own_service, record_id) AS service_name, arg_min(own_parent, record_id) AS parent_span_id,
        arg_min(own_name, record_id) AS trace_name, arg_min(own_start, record_id) AS start_time,
        arg_min(own_end, record_id) AS end_time, arg_min(own_stamp, record_id) AS start_id
    FROM sessioned GROUP BY trace_id, span_id, span_session
),
side_sessions AS (
    SELECT trace_id, span_id, is_bound, max(received_us) AS seen_us, arg_min(own_start, record_id) AS start_time,
        arg_min(own_end, record_id) AS end_time, list(DISTINCT event_id) AS ids,
        count(*) FILTER (log_level IN ('WARN', 'ERROR', 'CRITICAL')) > 0 AS has_alert
    FROM sessioned GROUP BY trace_id, span_id, is_bound, side_session
),
session_pairs AS (
    SELECT trace_id, span_id, b.seen_us AS lifecycle_seen_us, l.seen_us AS logs_seen_us, b.start_time, b.end_time,
        b.ids AS bound_ids, l.ids AS log_ids, l.has_alert
    FROM side_sessions b JOIN side_sessions l USING (trace_id, span_id)
    WHERE b.is_bound AND NOT l.is_bound AND abs(b.seen_us - l.seen_us) <= 300000000
),
-- Each start or end record with each log session of its span that ended within five minutes of it, or else alone.
matched_marks AS (
    SELECT m.*, l.* EXCLUDE (trace_id, span_id)
    FROM sessioned m LEFT JOIN (
        SELECT trace_id, span_id, side_session AS log_session, min(received_us) AS logs_first_us,
            max(received_us) AS logs_last_us, count(*) AS n_logs
        FROM sessioned WHERE NOT is_bound GROUP BY ALL
    ) l ON l.trace_id = m.trace_id AND l.span_id = m.span_id AND abs(logs_last_us - received_us) <= 300000000
    WHERE is_bound
),
-- Each record in its five hopping windows.
windowed AS (
    SELECT *, (received_us // 60000000 - back) * 60000000 AS window_start_us FROM records, range(5) AS hops(back)
),
-- The messages of calls, flat and as sent, each with the first check it fails.
rpc_messages AS (
    SELECT request_id, received_at, pos, m IS NULL AS is_missing,
        coalesce(m.trace_context.trace_id, '') AS trace_id, coalesce(m.span_id, '') AS span_id,
        coalesce(m.parent_span_id, '') AS parent_span_id, coalesce(m.timestamp_us, 0) AS timestamp_us,
        coalesce(m.service_name, '') AS service_name,
        CASE WHEN m.start_event IS NOT NULL THEN 'START' WHEN m.end_event IS NOT NULL THEN 'END'
            WHEN m.log_event IS NOT NULL THEN 'LOG' END AS event_kind,
        coalesce(CASE event_kind WHEN 'START' THEN m.start_event.event_id WHEN 'END' THEN m.end_event.event_id
            ELSE m.log_event.event_id END, 0) AS event_id,
        CASE event_kind WHEN 'START' THEN m.start_event.json_string WHEN 'END' THEN m.end_event.json_string
            ELSE m.log_event.json_string END AS metadata_json,
        CASE WHEN event_kind = 'LOG' THEN coalesce(m.log_event.log_level, 'DEBUG') END AS log_level,
        lower(trace_id) || '_' || lower(span_id) || '_' || event_id AS record_key,
        '[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}' AS id_form,
        CASE WHEN NOT regexp_matches(span_id, '[^ \t\r\n]') THEN 'invalid span_id'
            WHEN NOT regexp_full_match(span_id, id_form) THEN 'span_id format is invalid'
            WHEN NOT regexp_full_match(trace_id, id_form) THEN 'trace_id is not valid'
            WHEN regexp_matches(parent_span_id, '[^ \t\r\n]') AND NOT regexp_full_match(parent_span_id, id_form)
                THEN 'parent span id format is invalid'
            WHEN abs(timestamp_us // 1000 - epoch_ms(received_at)) > 300000 THEN 'please verify system time'
            WHEN event_kind = 'START' AND NOT regexp_matches(service_name, '[^ \t\r\n]') THEN 'service name is invalid'
        END AS error
    FROM (SELECT *, unnest(span_data) AS m, generate_subscripts(span_data, 1) - 1 AS pos FROM rpc_uploads)
),
-- Every value in every post that is a JSON object. `place` is its path and `field` that path without list positions,
-- both with names in their spelling with underscores.
posted_values AS (
    SELECT request_id, received_at, endpoint, v.type, v.value ->> '$' AS text,
        list_reduce(
            [v.fullkey, 'authToken', 'spanData', 'traceContext', 'traceId', 'traceName', 'spanId', 'parentSpanId',
                'startEvent', 'endEvent', 'logEvent', 'eventId', 'serviceName', 'eventLocation',
                'internalSpanRefNumber', 'internalMeta'],
            lambda path, name: replace(
                replace(path, '"', ''), '.' || name, '.' || lower(regexp_replace(name, '([A-Z])', '_\1', 'g')))
        ) AS place,
        CASE WHEN endpoint = '/uploadSpan' THEN regexp_replace(place, '^\$\.span_data', 'span')
            ELSE regexp_replace(place, '^\$\.span_data\[\d+\]', 'span') END AS field
    FROM (SELECT * FROM http_uploads WHERE json_type(TRY_CAST(body_text AS json)) = 'OBJECT') AS posts,
        json_tree(posts.body_text) AS v
),
accepted_posts AS (
    SELECT request_id FROM posted_values GROUP BY request_id
    HAVING bool_and(CASE
        WHEN regexp_full_match(field, '\$|span(\.(trace_context|(start|end|log)_event))?')
            THEN type IN ('NULL', 'OBJECT')
        WHEN field = '$.span_data' THEN type IN ('NULL', 'ARRAY')
        WHEN regexp_full_match(field,
            '\$\.auth_token|span\.((parent_)?span_id|service_name|event_location|internal_meta'
            || '|trace_context\.trace_(id|name)|(start|end|log)_event\.jsonString|log_event\.message)')
            THEN type IN ('NULL', 'VARCHAR')
        WHEN regexp_full_match(field, 'span\.(timestamp|internal_span_ref_number|(start|end|log)_event\.event_id)')
            THEN type = 'NULL' OR (regexp_full_match(text, '[0-9]+') AND TRY_CAST(text AS bigint) IS NOT NULL)
        WHEN field = 'span.log_event.level'
            THEN type = 'NULL' OR regexp_full_match(text, '[0-4]|DEBUG|INFO|WARN|ERROR|CRITICAL')
        ELSE endpoint = '/bulkUpload' END)
    EXCEPT
    SELECT request_id FROM posted_values WHERE regexp_full_match(field, 'span\.(start|end|log)_event')
        AND type <> 'NULL'
    GROUP BY request_id, regexp_replace(place, '\.[a-z_]+$', '') HAVING count(*) > 1
),
posted_events AS (
    SELECT request_id, received_at, endpoint, pos,
        lower(coalesce(f['span.trace_context.trace_id'], '')) AS trace_id,
        lower(coalesce(f['span.span_id'], '')) AS span_id,
        lower(coalesce(f['span.parent_span_id'], '')) AS parent_span_id,
        coalesce(f['span.trace_context.trace_name'], '') AS trace_name,
        upper(regexp_extract(event, 'start|end|log')) AS event_kind,
        CAST(coalesce(f[event || '.event_id'], '0') AS bigint) AS event_id,
        CAST(coalesce(f['span.timestamp'], '0') AS bigint) AS timestamp_us,
        coalesce(f['span.service_name'], '') AS service_name, coalesce(f[event || '.jsonString'], '') AS metadata_json,
        CASE WHEN event_kind = 'LOG' THEN coalesce(
            ['DEBUG', 'INFO', 'WARN', 'ERROR', 'CRITICAL'][TRY_CAST(f[event || '.level'] AS int) + 1],
            f[event || '.level'], 'DEBUG') END AS log_level,
        CASE WHEN event_kind = 'LOG' THEN coalesce(f[event || '.message'], '') END AS message
    FROM (
        SELECT request_id, received_at, endpoint,
            coalesce(TRY_CAST(regexp_extract(place, '^\$\.span_data\[(\d+)\]', 1) AS bigint), 0) AS pos,
            map(list(field), list(text)) AS f,
            max(field) FILTER (regexp_full_match(field, 'span\.(start|end|log)_event')) AS event
        FROM posted_values SEMI JOIN accepted_posts USING (request_id)
        WHERE field LIKE 'span.%' AND type <> 'NULL' GROUP BY ALL
    )
    WHERE event IS NOT NULL
),
readable_snapshots AS (
    SELECT *, CASE WHEN json_array_length(doc, '$.rootNode.children') > 0 THEN doc END AS grown,
        nullif(CAST(grown ->> 'startTime' AS bigint), 0) AS start_time,
        nullif(CAST(grown ->> 'endTime' AS bigint), 0) AS end_time
    FROM (SELECT DISTINCT *, TRY_CAST(tree_json AS json) AS doc FROM trace_snapshots) WHERE json_type(doc) = 'OBJECT'
),
snapshot_walk AS (
    SELECT snapshot_id, trace_id, doc -> 'rootNode' AS node, NULL::varchar AS enclosing_id, []::bigint[] AS path
    FROM readable_snapshots
    UNION ALL
    SELECT snapshot_id, trace_id, unnest(children), node ->> 'spanId',
        list_append(path, generate_subscripts(children, 1))
    FROM (SELECT *, json_extract(node, '$.children[*]') AS children FROM snapshot_walk)
),
snapshot_nodes AS (
    SELECT *, row_number() OVER (PARTITION BY snapshot_id ORDER BY path) AS node_no, node ->> 'spanId' AS span_id,
        CASE WHEN regexp_matches(node ->> 'serviceName', '[^ \t\r\n]') THEN node ->> 'serviceName' END AS service_name,
        nullif(CAST(node ->> 'startTime' AS bigint), 0) AS start_time,
        nullif(CAST(node ->> 'endTime' AS bigint), 0) AS end_time, json_extract(node, '$.events[*]') AS node_events
    FROM snapshot_walk WHERE len(path) > 0
)
