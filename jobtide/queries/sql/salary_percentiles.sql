-- with listings
WITH markets AS (
    SELECT region, category, count(*) AS listings, list(pay ORDER BY pay) AS pays
    FROM listings WHERE pay IS NOT NULL GROUP BY ALL
),
neighbours AS (
    SELECT *, [{low: pays[floor(p)::BIGINT + 1], high: pays[ceil(p)::BIGINT + 1], part: p - floor(p)}
               FOR p IN [(listings - 1) * (percent / 100) FOR percent IN [10, 25, 50, 75, 90]]] AS near
    FROM markets
)
SELECT region, category, listings, q[1] AS p10, q[2] AS p25, q[3] AS p50, q[4] AS p75, q[5] AS p90
FROM (
    SELECT *, [if(n.low = n.high, n.low, n.low * (1 - n.part) + n.high * n.part) FOR n IN near] AS q
    FROM neighbours
)
