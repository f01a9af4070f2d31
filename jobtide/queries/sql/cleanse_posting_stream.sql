-- with decoded
SELECT ad_id, list_id, subject, company_name, region, category, min_salary, max_salary,
       timestamp_iso, average_salary, salary_tier, 1 AS success, 0 AS failure
FROM decoded
