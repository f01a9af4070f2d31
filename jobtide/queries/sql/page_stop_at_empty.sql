-- with page_ads
SELECT crawl_id, page, (count(*) FILTER (in_category))::INT AS n_ads,
       (sum(n_ads) OVER (PARTITION BY crawl_id ORDER BY page) - n_ads)::BIGINT AS ads_before
FROM page_ads LEFT JOIN stops USING (crawl_id)
WHERE stop_page IS NULL OR page < stop_page
GROUP BY crawl_id, page
