-- with cleansed
WITH hours AS (
    SELECT region, date_trunc('hour', listed_at) AS hour_start, count(DISTINCT list_id) AS listings
    FROM cleansed WHERE listed_at IS NOT NULL GROUP BY ALL
)
SELECT this.region, this.hour_start, this.listings, coalesce(sum(before.listings), 0) / 7 AS baseline
FROM hours AS this
LEFT JOIN hours AS before
  ON before.region IS NOT DISTINCT FROM this.region
 AND hour(before.hour_start) = hour(this.hour_start)
 AND date_diff('day', before.hour_start, this.hour_start) BETWEEN 1 AND 7
WHERE this.hour_start::DATE BETWEEN '2023-12-11' AND '2024-01-30' AND this.listings >= 5
GROUP BY this.region, this.hour_start, this.listings
HAVING 7 * this.listings > 3 * coalesce(sum(before.listings), 0)
