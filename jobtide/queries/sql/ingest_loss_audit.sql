-- with normalised
WITH wanted AS (
    SELECT *, unnest(['ad_id', 'list_id', 'subject', 'company_name', 'region', 'category',
                      'min_salary', 'max_salary', 'timestamp_iso']) AS field
    FROM (SELECT DISTINCT folder_id, file_name, line_no FROM csv_cells)
)
SELECT field,
       CASE WHEN coalesce(cell, '') = '' THEN 'absent'
            WHEN text IS NULL THEN 'missing_token'
            WHEN field LIKE '%salary' AND number IS NULL THEN 'bad_number'
            WHEN field = 'timestamp_iso' AND time_ms IS NULL THEN 'bad_time' END AS reason,
       coalesce(cell, '') AS cell_text,
       count(*) AS cells, count(DISTINCT (folder_id, file_name)) AS files
FROM wanted LEFT JOIN typed_cells USING (folder_id, file_name, line_no, field)
WHERE reason IS NOT NULL
GROUP BY ALL
