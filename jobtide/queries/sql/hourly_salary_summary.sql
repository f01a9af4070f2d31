-- with cleansed
SELECT date_trunc('hour', listed_at) AS hour_start, category, count(*) AS postings,
       sum(average_salary) AS salary_sum, avg(average_salary) AS mean_salary,
       min(average_salary) AS lowest_salary, max(average_salary) AS highest_salary
FROM cleansed
WHERE listed_at IS NOT NULL
GROUP BY ALL
