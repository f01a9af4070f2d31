-- with page_ads
SELECT crawl_id, page, position::INT AS position,
       ad ->> 'ad_id' AS ad_id, ad ->> 'list_id' AS list_id, ad ->> 'subject' AS subject
FROM page_ads
WHERE in_category
