-- with page_ads
SELECT ad ->> 'list_id' AS list_id, count(*) AS sightings, count(DISTINCT crawl_id) AS crawls,
       make_timestamp(epoch_us(min(fetched_at))) AS first_seen,
       make_timestamp(epoch_us(max(fetched_at))) AS last_seen,
       min(page) AS best_page, count(DISTINCT list_time_ms) AS list_times
FROM page_ads
WHERE list_id IS NOT NULL
GROUP BY ALL
