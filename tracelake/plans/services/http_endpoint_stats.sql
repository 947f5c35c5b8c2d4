WITH requests AS (
    SELECT coalesce(arg_min(own_service, record_id), '') AS service_name, arg_min(said['http.url'], record_id) AS url,
        upper(coalesce(arg_min(said['http.method'], record_id), '')) AS http_method,
        CAST(arg_min(said['http.status_code'], record_id)
            FILTER (regexp_full_match(said['http.status_code'], '[0-9]{1,9}')) AS int) AS status,
        CAST(arg_min(said['http.response.content_length'], record_id)
            FILTER (regexp_full_match(said['http.response.content_length'], '[0-9]{1,9}')) AS int) AS n_bytes,
        url.split_part('?', 1).split_part('#', 1).regexp_replace('^[A-Za-z][A-Za-z0-9+.-]*://[^/]*', '') AS path
    FROM described GROUP BY trace_id, span_id
)
SELECT service_name, http_method,
    CASE WHEN path = '' THEN '/' ELSE array_to_string([
        regexp_replace(part, '^([0-9]+|[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12})$', '{id}')
        FOR part IN string_split(path, '/')], '/') END AS url_path,
    count(*) AS n_requests, count(*) FILTER (status // 100 = 4) AS n_client_errors,
    count(*) FILTER (status // 100 = 5) AS n_server_errors, count(*) FILTER (status IS NULL) AS n_no_status,
    CAST(coalesce(sum(n_bytes), 0) AS bigint) AS response_bytes
FROM requests WHERE url IS NOT NULL GROUP BY 1, 2, 3
