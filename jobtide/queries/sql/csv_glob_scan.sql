-- with landed
SELECT crawl_id, chunk || '.csv' AS file_name,
       coalesce(ad ->> 'ad_id', '') AS ad_id,
       coalesce(ad ->> 'list_id', '') AS list_id,
       coalesce(ad ->> 'subject', '') AS subject,
       coalesce(ad ->> 'company_name', '') AS company_name,
       coalesce(ad ->> 'region', '') AS region,
       coalesce(ad ->> 'category', '') AS category,
       coalesce(ad ->> 'min_salary', '') AS min_salary,
       coalesce(ad ->> 'max_salary', '') AS max_salary,
       stamp AS timestamp_iso
FROM landed
