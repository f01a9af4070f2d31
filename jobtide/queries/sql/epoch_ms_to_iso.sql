-- with page_ads
SELECT crawl_id, page, position::INT AS position, ad ->> 'list_time' AS list_time,
       stamp AS timestamp_iso
FROM page_ads
