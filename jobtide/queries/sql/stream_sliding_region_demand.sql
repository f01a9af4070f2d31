-- with cleansed
SELECT window_start, window_start + INTERVAL 24 HOURS AS window_end, region,
       count(*) AS postings, avg(average_salary) AS mean_salary
FROM (
    SELECT *, time_bucket(INTERVAL 6 HOURS, listed_at) - to_hours(6 * unnest(range(4))) AS window_start
    FROM cleansed
    WHERE epoch_us(received_at) - epoch_us(listed_at) BETWEEN 0 AND 604800000000
)
GROUP BY window_start, region
