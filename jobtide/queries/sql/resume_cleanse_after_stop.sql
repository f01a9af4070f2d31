-- with decoded
SELECT msg_offset, CASE WHEN sent_at < TIMESTAMP '2024-01-01' THEN 1 ELSE 2 END AS run_no,
       list_id, timestamp_iso, average_salary, salary_tier
FROM decoded
