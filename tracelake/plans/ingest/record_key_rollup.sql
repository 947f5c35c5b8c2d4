SELECT parts[1] AS trace_key, count(*) AS n_records, count(DISTINCT coalesce(parts[2], '')) AS n_spans,
    count(DISTINCT record_key) AS n_keys, count(DISTINCT partition_no) AS n_partitions,
    count(*) FILTER (len(parts) <> 3) AS n_odd_keys,
    CAST(coalesce(sum(octet_length(payload)), 0) AS bigint) AS payload_bytes
FROM (SELECT DISTINCT *, string_split(record_key, '_') AS parts FROM topic_records) GROUP BY trace_key
