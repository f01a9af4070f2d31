-- with posting_cells
SELECT folder_id, file_name,
       CASE WHEN COLUMNS(* EXCLUDE (folder_id, file_name))
                 NOT IN ('', 'NA', 'N/A', 'NaN', 'null', 'None')
            THEN COLUMNS(* EXCLUDE (folder_id, file_name)) END
FROM posting_cells
