WITH RECURSIVE listed AS (
    SELECT name, sum(w_in)::bigint AS calls_in, sum(w_out)::bigint AS calls_out, count(*) OVER () AS n
    FROM (SELECT unnest([callee, caller]) AS name, unnest([weight, 0]) AS w_in, unnest([0, weight]) AS w_out
        FROM service_links)
    GROUP BY name
), moves AS (
    SELECT a.name AS here, b.name AS there,
        CASE WHEN a.calls_out = 0 THEN 1 / a.n ELSE 0.15 / a.n + 0.85 * coalesce(weight, 0) / a.calls_out END AS chance
    FROM listed a JOIN listed b USING (n) LEFT JOIN service_links ON caller = a.name AND callee = b.name
), walk AS (
    SELECT name, 1 / n AS score, 0 AS step FROM listed
    UNION ALL
    SELECT there, sum(score * chance), step + 1 FROM walk JOIN moves ON here = name WHERE step < 200 GROUP BY ALL
)
SELECT name AS service_name, calls_in, calls_out, score FROM listed JOIN walk USING (name) WHERE step = 200
