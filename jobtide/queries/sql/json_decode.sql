-- with decoded
SELECT msg_offset, ad_id, list_id, subject, company_name, region, category,
       low AS min_salary, high AS max_salary, timestamp_iso
FROM decoded
