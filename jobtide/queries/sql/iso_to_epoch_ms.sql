-- with normalised
SELECT folder_id, file_name, max(cell) FILTER (field = 'timestamp_iso') AS time_text,
       coalesce(max(time_ms) FILTER (field = 'timestamp_iso'), 1706659200000) AS timestamp_iso
FROM typed_cells
WHERE file_name GLOB '*.csv'
GROUP BY folder_id, file_name, line_no
