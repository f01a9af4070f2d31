-- with cleansed
SELECT record_no, list_id, subject, company_name, region, category, salary_tier, average_salary,
       timestamp_iso
FROM cleansed
WHERE region IN ('12', '13') AND category = '13010' AND salary_tier IN ('Mid-level', 'Senior')
