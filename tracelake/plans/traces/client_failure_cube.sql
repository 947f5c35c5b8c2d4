SELECT CAST(grouping(app, os, land) AS int) AS rolled_up, coalesce(app, '*') AS app_version,
    coalesce(os, '*') AS device_os, coalesce(land, '*') AS country, count(*) AS n_traces,
    count(*) FILTER (failed) AS n_failed, count(DISTINCT user_id) FILTER (failed) AS n_users_hit
FROM (
    SELECT coalesce(arg_min(said['app.version'], record_id), '') AS app,
        coalesce(arg_min(said['device.os'], record_id), '') AS os,
        coalesce(arg_min(said['http.request.country'], record_id), '') AS land,
        arg_min(said['user.id'], record_id) AS user_id, bool_or(is_failure) AS failed
    FROM described GROUP BY trace_id
)
GROUP BY CUBE (app, os, land) HAVING count(*) > 0
