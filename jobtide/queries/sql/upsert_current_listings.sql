-- with listings
SELECT list_id, record_no, ad_id, subject, company_name, region, category, average_salary,
       salary_tier, timestamp_iso, first_received_at
FROM listings
JOIN (
    SELECT list_id, make_timestamp(epoch_us(min(received_at))) AS first_received_at
    FROM parsed_postings GROUP BY list_id
) USING (list_id)
