-- with cleansed
SELECT region, category, salary_tier, count(*) AS postings, sum(average_salary) AS salary_sum,
       avg(average_salary) AS mean_salary, min(average_salary) AS lowest_salary,
       max(average_salary) AS highest_salary, avg(min_salary) AS mean_min,
       avg(max_salary) AS mean_max, min(min_salary) AS lowest_min, max(max_salary) AS highest_max
FROM cleansed
GROUP BY ALL
