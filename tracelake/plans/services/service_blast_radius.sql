WITH RECURSIVE chains AS (
    SELECT callee AS service_name, caller AS dependent, 1::bigint AS hops FROM service_links
    UNION
    SELECT service_name, caller, hops + 1 FROM chains JOIN service_links ON callee = dependent
    WHERE hops < (SELECT count(DISTINCT callee) FROM service_links)
)
SELECT service_name, dependent, min(hops) AS hops FROM chains WHERE service_name <> dependent GROUP BY ALL
