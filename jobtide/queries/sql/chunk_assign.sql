-- with landed
SELECT crawl_id, ad_no, page, chunk, ad ->> 'ad_id' AS ad_id FROM landed
