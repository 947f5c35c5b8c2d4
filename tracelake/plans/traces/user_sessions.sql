WITH actions AS (
    SELECT trace_id, arg_min(said['user.id'], record_id) AS user_id, arg_min(own_name, record_id) AS name,
        min(received_us) AS time_us, bool_or(is_failure) AS failed
    FROM described GROUP BY trace_id HAVING user_id IS NOT NULL
), numbered AS (
    SELECT *, count(*) FILTER (begins) OVER (PARTITION BY user_id ORDER BY time_us, trace_id) AS session_no
    FROM (
        SELECT *, coalesce(
            time_us - lag(time_us) OVER (PARTITION BY user_id ORDER BY time_us, trace_id) > 1800000000, true) AS begins
        FROM actions
    )
)
SELECT user_id, session_no, min(time_us) AS first_us, max(time_us) AS last_us,
    first(name ORDER BY time_us, trace_id) AS first_action, last(name ORDER BY time_us, trace_id) AS last_action,
    count(*) AS n_traces, count(*) FILTER (failed) AS n_failed
FROM numbered GROUP BY ALL
