-- with decoded
SELECT date_trunc('hour', sent_at) AS hour_start, count(*) AS processed_records,
       count(*) - count(fault) AS success_records, count(fault) AS failure_records,
       count(fault) / count(*) AS failure_rate, count(fault) * 10 > count(*) AS alert
FROM decoded
GROUP BY hour_start
