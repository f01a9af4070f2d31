-- with listings
SELECT list_id, category, pay, median(pay) OVER (PARTITION BY category) AS median_pay,
       CASE WHEN pay > 4 * median_pay THEN 'high' WHEN pay < median_pay / 4 THEN 'low' END AS side
FROM listings
WHERE pay IS NOT NULL
QUALIFY side IS NOT NULL
