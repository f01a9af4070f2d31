-- The JSON chunks, with null for the objects of an unreadable one, and every cell of the others.
json_files AS (
    SELECT folder_id, file_name,
           CASE WHEN is_array AND len([i FOR i IN items IF json_type(i) = 'OBJECT']) = len(items)
                THEN items END AS objects
    FROM (
        SELECT *, try(json_type(decode(content))) = 'ARRAY' AS is_array,
               try(json_extract(decode(content), '$[*]')) AS items
        FROM chunk_files WHERE file_name GLOB 'jobs_*.json'
    )
),
json_cells AS (
    SELECT folder_id, file_name, line_no,
           unnest(list_append(json_keys(object), NULL)) AS field,
           unnest(json_extract_string(object, '$.*')) AS cell
    FROM (
        SELECT folder_id, file_name,
               unnest(objects) AS object, generate_subscripts(objects, 1) AS line_no
        FROM json_files
    )
)
