-- with cleansed
WITH counts AS (
    SELECT category, (isodow(local) - 1) * 24 + hour(local) AS slot, count(*) AS n
    FROM (SELECT category, listed_at + INTERVAL 7 HOURS AS local FROM cleansed)
    WHERE local IS NOT NULL GROUP BY ALL
)
SELECT grid.category, (grid.slot // 24 + 1)::INT AS local_weekday, (grid.slot % 24)::INT AS local_hour,
       coalesce(n, 0) AS postings, postings / sum(n) OVER (PARTITION BY grid.category) AS share
FROM (SELECT category, unnest(range(168)) AS slot FROM (SELECT DISTINCT category FROM counts)) AS grid
LEFT JOIN counts ON counts.category IS NOT DISTINCT FROM grid.category AND counts.slot = grid.slot
