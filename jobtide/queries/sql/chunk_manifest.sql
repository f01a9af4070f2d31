-- with landed
SELECT crawl_id, chunk, count(*) AS n_rows, min(page) AS first_page, max(page) AS last_page,
       list_unique(list_append(flatten(list(json_keys(ad))), 'timestamp_iso'))::BIGINT AS n_fields,
       count(*) OVER (PARTITION BY crawl_id) AS n_chunks
FROM landed
GROUP BY crawl_id, chunk
