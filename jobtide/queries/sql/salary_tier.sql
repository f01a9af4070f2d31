-- with cleansed
SELECT record_no, average_salary, salary_tier FROM cleansed
