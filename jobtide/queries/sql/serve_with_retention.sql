-- with decoded
WITH judged AS (
    SELECT *, coalesce(timestamp_iso >= max(epoch_us(sent_at)) OVER () // 1000 - 7 * 86400000, false) AS live
    FROM decoded
)
SELECT CASE WHEN timestamp_iso BETWEEN 0 AND 253402300799999
            THEN epoch_ms(timestamp_iso)::DATE END AS listing_date,
       count(*) FILTER (live) AS live_postings,
       coalesce(sum(average_salary) FILTER (live), 0) AS live_salary_sum,
       count(*) FILTER (NOT live) AS expired_postings
FROM judged
GROUP BY ALL
