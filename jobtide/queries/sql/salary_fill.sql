-- with cleansed
SELECT record_no, min_salary, max_salary FROM cleansed
