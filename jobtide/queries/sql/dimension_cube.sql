-- with cleansed
SELECT grouping(region, category, salary_tier)::INT AS rolled_up, region, category, salary_tier,
       count(*) AS postings, count(DISTINCT list_id) AS listings, avg(average_salary) AS mean_salary,
       min(average_salary) AS lowest_salary, max(average_salary) AS highest_salary
FROM cleansed
GROUP BY CUBE (region, category, salary_tier)
HAVING count(*) > 0
