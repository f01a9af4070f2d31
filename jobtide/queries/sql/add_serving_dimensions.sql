-- with decoded
SELECT CASE WHEN sent_at >= '2024-01-16' THEN object ->> 'contract_type' END AS contract_type,
       CASE WHEN sent_at >= '2024-01-16' THEN object ->> 'verified' END AS verified,
       salary_tier, count(*) AS postings, count(DISTINCT list_id) AS listings,
       avg(average_salary) AS mean_salary
FROM decoded
GROUP BY ALL
