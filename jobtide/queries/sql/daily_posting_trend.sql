-- with cleansed
WITH counts AS (
    SELECT region, listing_date, count(*) AS postings
    FROM cleansed WHERE listing_date BETWEEN '2023-12-04' AND '2024-01-30' GROUP BY ALL
),
series AS (
    SELECT days.region, days.listing_date, coalesce(postings, 0) AS postings
    FROM (
        SELECT region, DATE '2023-12-04' + unnest(range(58))::INT AS listing_date
        FROM (SELECT DISTINCT region FROM counts)
    ) AS days
    LEFT JOIN counts
      ON counts.region IS NOT DISTINCT FROM days.region AND counts.listing_date = days.listing_date
)
SELECT *, avg(postings) OVER (by_day ROWS 6 PRECEDING) AS mean_7d,
       postings / nullif(lag(postings, 7) OVER by_day, 0) AS week_ratio
FROM series
WINDOW by_day AS (PARTITION BY region ORDER BY listing_date)
