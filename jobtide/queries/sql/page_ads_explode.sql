-- with page_ads
SELECT crawl_id, page, position::INT AS position, ad::VARCHAR AS ad FROM page_ads
