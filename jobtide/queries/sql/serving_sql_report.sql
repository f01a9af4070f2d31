-- with cleansed
SELECT company_name, (row_number() OVER (ORDER BY count(*) DESC, company_name))::INT AS place,
       count(*) AS senior_postings, count(DISTINCT list_id) AS listings,
       count(DISTINCT region) AS regions, max(average_salary) AS top_salary
FROM cleansed
WHERE salary_tier = 'Senior' AND company_name IS NOT NULL
GROUP BY company_name
QUALIFY place <= 100
