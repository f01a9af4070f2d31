-- with page_ads
-- The ads that are landed, with their number and chunk.
landed AS (
    SELECT *, printf('jobs_%03d', (ad_no + 999) // 1000) AS chunk
    FROM (
        SELECT *, row_number() OVER (PARTITION BY crawl_id ORDER BY page, position) AS ad_no
        FROM page_ads LEFT JOIN stops USING (crawl_id)
        WHERE in_category AND (stop_page IS NULL OR page < stop_page)
    )
    WHERE ad_no <= 5000
)
