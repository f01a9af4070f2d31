SELECT received_date, count(*) AS records,
       list(lag_ms ORDER BY lag_ms)[(count(*) + 1) // 2] AS median_lag_ms,
       list(lag_ms ORDER BY lag_ms)[(95 * count(*) + 99) // 100] AS p95_lag_ms,
       max(lag_ms) AS max_lag_ms, count(*) FILTER (lag_ms > 604800000) AS expired_on_arrival
FROM (
    SELECT DISTINCT record_no, make_timestamp(epoch_us(received_at))::DATE AS received_date,
           epoch_us(received_at) // 1000 - timestamp_iso AS lag_ms
    FROM parsed_postings WHERE timestamp_iso >= 0
)
GROUP BY received_date
