-- with landed
SELECT crawl_id, page, min(ad_no) - 1 AS ads_before, count(*) AS taken FROM landed GROUP BY ALL
