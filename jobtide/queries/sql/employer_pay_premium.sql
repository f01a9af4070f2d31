-- with listings
WITH compared AS (
    SELECT company_name, pay,
           avg(pay) OVER (
               PARTITION BY region, category ORDER BY company_name
               ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING EXCLUDE GROUP) AS market_pay
    FROM listings
    WHERE pay IS NOT NULL AND company_name IS NOT NULL AND region IS NOT NULL AND category IS NOT NULL
)
SELECT company_name, count(*) AS listings, avg(pay) AS mean_pay, avg(market_pay) AS mean_market_pay,
       mean_pay / mean_market_pay AS pay_ratio
FROM compared
WHERE market_pay IS NOT NULL
GROUP BY company_name
