-- with cleansed
WITH accepted AS (
    SELECT record_no, list_id, timestamp_iso, pay
    FROM cleansed
    WHERE list_id IS NOT NULL AND timestamp_iso IS NOT NULL AND pay IS NOT NULL
    QUALIFY coalesce(timestamp_iso > max(timestamp_iso) OVER (
        PARTITION BY list_id ORDER BY record_no
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), true)
)
SELECT record_no, list_id, timestamp_iso,
       lag(pay) OVER (PARTITION BY list_id ORDER BY record_no) AS old_pay, pay AS new_pay,
       CASE WHEN pay > old_pay THEN 'up' ELSE 'down' END AS direction
FROM accepted
QUALIFY pay <> old_pay
