-- with cleansed
WITH main AS (
    SELECT company_name, category AS main_category
    FROM parsed_postings WHERE category IS NOT NULL
    GROUP BY company_name, category
    QUALIFY row_number() OVER (PARTITION BY company_name ORDER BY count(*) DESC, category) = 1
)
SELECT company_name, count(*) AS postings, count(DISTINCT list_id) AS listings,
       count(DISTINCT region) AS regions, main_category,
       min(timestamp_iso) AS first_listed_ms, max(timestamp_iso) AS last_listed_ms,
       count(pay) / count(*) AS disclosed_share, avg(pay) AS mean_pay
FROM cleansed LEFT JOIN main USING (company_name)
WHERE company_name IS NOT NULL
GROUP BY ALL
