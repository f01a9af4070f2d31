-- with decoded
SELECT sent_at::DATE AS sent_date, count(*) AS processed_records,
       count(*) - count(fault) AS success_records, count(fault) AS failure_records
FROM decoded
GROUP BY sent_date
