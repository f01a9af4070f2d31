-- with cleansed
SELECT listing_date, region, salary_tier, count(*) AS postings, sum(average_salary) AS salary_sum,
       count(*) FILTER (epoch_us(received_at) >= 1706054400000000) AS added_postings
FROM cleansed
GROUP BY ALL
