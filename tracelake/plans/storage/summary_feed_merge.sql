SELECT *, count(*) OVER (PARTITION BY trace_id) AS n_origins
FROM (
    SELECT trace_id, 'complete' AS origin, start_time, end_time, max(received_us) AS updated_us
    FROM bounds JOIN records USING (trace_id) WHERE start_time IS NOT NULL AND end_time IS NOT NULL GROUP BY ALL
    UNION ALL
    SELECT trace_id, 'incomplete', min(start_time), max(end_time), epoch_us(max(received_at))
    FROM readable_snapshots GROUP BY trace_id
)
QUALIFY row_number() OVER (PARTITION BY trace_id ORDER BY updated_us DESC, origin) = 1
