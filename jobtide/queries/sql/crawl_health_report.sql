-- with page_ads
WITH crawls AS (
    SELECT crawl_id, count(*) AS pages, count(*) - count(good.status) AS failed_pages
    FROM listing_pages LEFT JOIN good_pages AS good USING (crawl_id, page)
    GROUP BY crawl_id
)
SELECT crawl_id, pages, failed_pages, stop_page,
       count(ad) FILTER (reached) AS ads,
       count(DISTINCT ad ->> 'list_id') FILTER (reached) AS listings,
       count(ad) FILTER (reached AND NOT in_category) AS off_category,
       count(ad) FILTER (NOT reached) AS ads_after_stop
FROM (
    SELECT *, stop_page IS NULL OR page < stop_page AS reached
    FROM crawls LEFT JOIN stops USING (crawl_id) LEFT JOIN page_ads USING (crawl_id)
)
GROUP BY ALL
