-- with landed
SELECT crawl_id, chunk || unnest(['.csv', '.json']) AS file_name, n_rows
FROM (SELECT crawl_id, chunk, count(*) AS n_rows FROM landed GROUP BY ALL)
