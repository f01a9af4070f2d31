-- with decoded
SELECT list_id, timestamp_iso, msg_offset, subject, region, average_salary, salary_tier
FROM decoded ANTI JOIN parsed_postings USING (list_id, timestamp_iso)
WHERE list_id IS NOT NULL AND timestamp_iso IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY list_id, timestamp_iso ORDER BY msg_offset) = 1
