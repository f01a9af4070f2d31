-- with cleansed
SELECT ad_id, list_id, subject, company_name, region, category, salary_tier,
       min_salary, max_salary, average_salary, timestamp_iso
FROM cleansed
WHERE timestamp_iso >= 1706054400000
