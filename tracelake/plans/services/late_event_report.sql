SELECT coalesce(own_service, '') AS service_name, count(*) AS n_records, count(*) - count(lag_us) AS n_unusable,
    count(*) FILTER (lag_us > 0) AS n_out_of_order, count(*) FILTER (lag_us > 600000000) AS n_late,
    max(lag_us) AS max_lag_us
FROM records LEFT JOIN (
    SELECT record_id, max(timestamp_us) OVER (ORDER BY record_id) - timestamp_us AS lag_us
    FROM records WHERE timestamp_us <> 0 AND timestamp_us <= received_us + 300000000
) USING (record_id)
GROUP BY 1
