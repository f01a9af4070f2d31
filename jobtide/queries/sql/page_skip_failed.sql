-- with page_ads
SELECT crawl_id, page, status,
       CASE WHEN status IS NULL THEN 'no_response'
            WHEN status >= 400 THEN 'error_status' ELSE 'bad_body' END AS reason
FROM listing_pages ANTI JOIN good_pages USING (crawl_id, page)
