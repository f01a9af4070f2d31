-- with landed
SELECT crawl_id, ad_no, chunk,
       ad ->> 'ad_id' AS ad_id, ad ->> 'list_id' AS list_id, ad ->> 'subject' AS subject,
       ad ->> 'company_name' AS company_name, ad ->> 'region' AS region,
       ad ->> 'min_salary' AS min_salary, ad ->> 'max_salary' AS max_salary,
       stamp AS timestamp_iso
FROM landed
