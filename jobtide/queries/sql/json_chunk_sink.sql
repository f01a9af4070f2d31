-- with landed
SELECT crawl_id, chunk || '.json' AS file_name, count(*) AS objects FROM landed GROUP BY ALL
