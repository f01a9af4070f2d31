-- with landed
SELECT crawl_id, chunk || '.csv' AS file_name, 'ok' AS status, count(*) AS records
FROM landed
GROUP BY crawl_id, chunk
