-- with normalised
SELECT folder_id, files_ok, files_failed,
       coalesce(messages, 0) AS messages, coalesce(listings, 0) AS listings
FROM (
    SELECT folder_id, count(*) FILTER (status = 'ok') AS files_ok,
           count(*) FILTER (status <> 'ok') AS files_failed
    FROM csv_files GROUP BY folder_id
)
LEFT JOIN (
    SELECT folder_id, count(*) AS messages, count(DISTINCT msg_key) AS listings
    FROM ingested GROUP BY folder_id
) USING (folder_id)
