WITH failing AS (
    SELECT *, count(*) OVER (PARTITION BY service_name) AS n
    FROM (SELECT DISTINCT trace_id, service_name FROM spans WHERE failed)
)
SELECT a.service_name AS service_a, b.service_name AS service_b, count(*) AS n_both, a.n AS n_a, b.n AS n_b,
    count(*) * (SELECT count(DISTINCT trace_id) FROM records) / (a.n * b.n) AS lift
FROM failing a JOIN failing b ON a.trace_id = b.trace_id AND a.service_name < b.service_name
GROUP BY a.service_name, b.service_name, a.n, b.n
