-- with normalised
SELECT * FROM normalised AS record
WHERE file_name GLOB '*.json' AND NOT EXISTS (
    FROM csv_files AS twin
    WHERE twin.folder_id = record.folder_id AND twin.status = 'ok'
      AND twin.file_name[:-5] = record.file_name[:-6]
)
