WITH RECURSIVE members AS (
    SELECT record_id, []::varchar[] AS path, meta::json AS value FROM records WHERE meta IS NOT NULL
    UNION ALL
    SELECT record_id, list_append(path, unnest(json_keys(value))), unnest(json_extract(value, '$.*'))
    FROM members WHERE json_type(value) = 'OBJECT'
)
SELECT array_to_string(path, '.') AS key_path,
    CASE WHEN json_type(value) = 'VARCHAR' THEN 'string'
        WHEN json_type(value) IN ('BOOLEAN', 'NULL', 'ARRAY', 'OBJECT') THEN lower(json_type(value))
        ELSE 'number' END AS value_type,
    count(DISTINCT record_id) AS n_records, count(DISTINCT record_id) FILTER (len(path) > 1) AS n_nested,
    count(DISTINCT trace_id) AS n_traces, min(received_us) AS first_seen_us
FROM members JOIN records USING (record_id) WHERE len(path) > 0 AND len(json_keys(value)) = 0 GROUP BY ALL
