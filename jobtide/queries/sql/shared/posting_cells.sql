-- with csv_files
-- The nine posting cells of each CSV record, untouched.
posting_cells AS (
    SELECT * EXCLUDE (line_no)
    FROM csv_cells
    PIVOT (max(cell) FOR field IN ('ad_id', 'list_id', 'subject', 'company_name', 'region',
                                   'category', 'min_salary', 'max_salary', 'timestamp_iso'))
)
