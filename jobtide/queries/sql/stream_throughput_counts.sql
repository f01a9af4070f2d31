SELECT window_start, window_start + INTERVAL 5 SECONDS AS window_end,
       count(*) AS processed_records, count(*) AS success_records, 0::BIGINT AS failure_records
FROM (
    SELECT time_bucket(INTERVAL 5 SECONDS, make_timestamp(epoch_us(sent_at))) AS window_start
    FROM raw_messages
)
GROUP BY window_start
