SELECT region,
       (row_number() OVER (
           PARTITION BY region ORDER BY count(DISTINCT list_id) DESC, company_name))::INT AS place,
       company_name, count(DISTINCT list_id) AS listings, count(*) AS postings
FROM parsed_postings
WHERE company_name IS NOT NULL AND list_id IS NOT NULL
GROUP BY region, company_name
QUALIFY place <= 10
