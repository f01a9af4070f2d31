-- with normalised
-- with decoded
SELECT list_id, coalesce(in_files, 0) AS file_records, coalesce(on_topic, 0) AS messages,
       coalesce(in_log, 0) AS stored_records,
       CASE WHEN on_topic IS NULL THEN 'not_published'
            WHEN in_log IS NULL THEN 'not_stored' ELSE 'none' END AS gap
FROM (SELECT list_id, count(*) AS in_files FROM ingested GROUP BY ALL)
FULL JOIN (
    SELECT plain_list_id AS list_id, count(*) AS on_topic FROM typed_payloads GROUP BY ALL
) USING (list_id)
LEFT JOIN (
    SELECT list_id, count(DISTINCT record_no) AS in_log FROM parsed_postings GROUP BY ALL
) USING (list_id)
WHERE list_id IS NOT NULL
