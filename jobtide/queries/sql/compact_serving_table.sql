-- with cleansed
SELECT listing_date, count(*) AS postings, sum(average_salary) AS salary_sum,
       (count(*) + 49999) // 50000 AS files
FROM cleansed
GROUP BY ALL
