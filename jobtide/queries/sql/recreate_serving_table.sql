-- with cleansed
SELECT listing_date, salary_tier, count(*) AS postings, sum(average_salary) AS salary_sum
FROM cleansed
GROUP BY ALL
