SELECT record_id, trace_id, span_id, texts['trace.signal'] AS trace_signal, texts['service.os'] AS service_os,
    texts['service.version'] AS service_version, texts['service.platform'] AS service_platform,
    texts['user.id'] AS user_id, texts['user.email'] AS user_email, texts['http.method'] AS http_method,
    texts['http.content_type'] AS http_content_type, numbers['http.status_code'] AS http_status_code,
    texts['http.url'] AS http_url, texts['http.request.body'] AS http_request_body,
    texts['http.response.body'] AS http_response_body, texts['http.request.ip'] AS http_request_ip,
    texts['http.request.country'] AS http_request_country, objects['http.request.headers'] AS http_request_headers,
    numbers['http.response.content_length'] AS http_response_content_length,
    objects['http.response.headers'] AS http_response_headers, texts['app.identifier'] AS app_identifier,
    numbers['app.buildNo'] AS app_build_no, texts['app.version'] AS app_version,
    texts['app.minOSVersion'] AS app_min_os_version, texts['app.targetOSVersion'] AS app_target_os_version,
    texts['device.os'] AS device_os, texts['device.osVersion'] AS device_os_version,
    texts['device.model'] AS device_model, texts['device.manufacturer'] AS device_manufacturer,
    texts['device.id'] AS device_id, texts['android.activity'] AS android_activity,
    texts['android.fragment'] AS android_fragment, texts['android.service'] AS android_service
FROM records LEFT JOIN (
    SELECT record_id, map(list(key), list(value)) AS texts,
        map(list(key), list(CASE WHEN regexp_full_match(value, '[0-9]{1,18}') THEN value::bigint END)) AS numbers,
        map(list(key), list(CASE WHEN json_type(found) = 'OBJECT' THEN found::varchar END)) AS objects
    FROM key_values GROUP BY record_id
) USING (record_id)
WHERE meta IS NOT NULL
