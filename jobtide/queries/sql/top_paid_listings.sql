-- with listings
SELECT region, category,
       (row_number() OVER (PARTITION BY region, category ORDER BY pay DESC, list_id))::INT AS place,
       list_id, subject, company_name, pay
FROM listings
WHERE pay IS NOT NULL
QUALIFY place <= 10
