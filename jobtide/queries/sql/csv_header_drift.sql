-- with csv_files
WITH layouts AS (
    SELECT header AS names, count(*) AS files,
           make_timestamp(epoch_us(min(modified_at))) AS first_modified,
           make_timestamp(epoch_us(max(modified_at))) AS last_modified,
           ['ad_id', 'list_id', 'subject', 'company_name', 'region', 'category',
            'min_salary', 'max_salary', 'timestamp_iso'] AS declared
    FROM csv_files WHERE header IS NOT NULL GROUP BY header
)
SELECT array_to_string(names, ',') AS header, files, first_modified, last_modified,
       coalesce(array_to_string(list_sort(
           [name FOR name IN declared IF NOT list_contains(names, name)]), ','), '') AS missing_fields,
       coalesce(array_to_string(list_sort(list_distinct(
           [name FOR name IN names IF NOT list_contains(declared, name)])), ','), '') AS extra_fields
FROM layouts
