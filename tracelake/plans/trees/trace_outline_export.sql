WITH tokens AS (
    SELECT trace_id, path, concat(CASE WHEN rank > 1 THEN ',' END, '{"spanId":', to_json(span_id), ',"startTime":',
        coalesce(start_time, 0), ',"endTime":', coalesce(end_time, 0), ',"children":[') AS token
    FROM tree
    UNION ALL
    SELECT trace_id, list_append(path, 9223372036854775807), ']}' FROM tree
), texts AS (
    SELECT trace_id, count(token) // 2 AS n_nodes,
        concat('{"spanId":"ROOT","startTime":0,"endTime":0,"children":[',
            string_agg(token, '' ORDER BY path), ']}') AS text
    FROM bounds LEFT JOIN tokens USING (trace_id) GROUP BY trace_id
)
SELECT trace_id, n_nodes, strlen(text) AS n_bytes, CASE WHEN n_bytes <= 10000000 THEN text END AS outline_json
FROM texts
