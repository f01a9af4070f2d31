-- with cleansed
SELECT record_no, min_salary, max_salary, average_salary FROM cleansed
