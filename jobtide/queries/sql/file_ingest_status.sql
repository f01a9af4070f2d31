-- with csv_files
SELECT folder_id, file_name, status, records FROM csv_files
