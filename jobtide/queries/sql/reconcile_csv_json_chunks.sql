-- with csv_files
-- with json_files
WITH ids AS (
    SELECT folder_id, regexp_replace(file_name, '\.(csv|json)$', '') AS chunk,
           CASE WHEN file_name GLOB '*.csv' THEN 1 ELSE -1 END AS side,
           coalesce(regexp_replace(max(cell) FILTER (field = 'ad_id'), '\.0$', ''), '') AS ad_id
    FROM (FROM csv_cells UNION ALL FROM json_cells)
    GROUP BY folder_id, file_name, line_no
),
unpaired AS (
    SELECT folder_id, chunk,
           sum(greatest(surplus, 0)) AS in_csv, sum(greatest(-surplus, 0)) AS in_json
    FROM (SELECT folder_id, chunk, sum(side) AS surplus FROM ids GROUP BY folder_id, chunk, ad_id)
    GROUP BY ALL
)
SELECT folder_id, chunk, csv_rows, json_rows,
       CASE WHEN csv_rows + json_rows >= 0 THEN coalesce(in_csv, 0)::BIGINT END AS only_csv,
       CASE WHEN csv_rows + json_rows >= 0 THEN coalesce(in_json, 0)::BIGINT END AS only_json,
       coalesce(only_csv + only_json = 0, false) AS matches
FROM (
    SELECT folder_id, file_name[:-5] AS chunk, CASE WHEN status = 'ok' THEN records END AS csv_rows
    FROM csv_files
)
FULL JOIN (
    SELECT folder_id, file_name[:-6] AS chunk, len(objects) AS json_rows FROM json_files
) USING (folder_id, chunk)
LEFT JOIN unpaired USING (folder_id, chunk)
