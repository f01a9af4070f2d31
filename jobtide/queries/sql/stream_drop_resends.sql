-- with cleansed
SELECT DISTINCT ad_id, list_id, subject, company_name, region, category, min_salary, max_salary,
       timestamp_iso
FROM cleansed
