-- with listings
SELECT region, asked_salary,
       count(*) FILTER (asked_salary BETWEEN min_salary::DOUBLE AND max_salary::DOUBLE) AS covering,
       count(*) FILTER (max_salary::DOUBLE >= asked_salary) AS reaching,
       reaching / count(*) AS reaching_share
FROM (
    SELECT region, min_salary, max_salary, 1000000 * unnest(range(1, 101)) AS asked_salary
    FROM listings WHERE pay IS NOT NULL AND min_salary <= max_salary
)
GROUP BY region, asked_salary
