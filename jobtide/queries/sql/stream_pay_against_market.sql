-- with decoded
-- with cleansed
SELECT msg_offset, list_id, region, category, average_salary AS pay, market_pay,
       average_salary / market_pay AS pay_ratio
FROM decoded
LEFT JOIN (
    SELECT region, category, median(pay) AS market_pay FROM cleansed GROUP BY ALL
) USING (region, category)
WHERE low > 0 AND high > 0 AND isfinite(low) AND isfinite(high)
