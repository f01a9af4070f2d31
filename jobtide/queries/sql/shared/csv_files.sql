-- The CSV chunks with their status, and every cell of the sound ones.
csv_texts AS (
    SELECT folder_id, file_name, modified_at, content IS NULL AS is_missing,
           regexp_replace(try(decode(content)), '^\x{FEFF}', '') AS text
    FROM chunk_files
    WHERE file_name GLOB 'jobs_*.csv'
),
csv_lines AS (
    SELECT folder_id, file_name, line_no,
           [CASE WHEN cell[1] = '"' THEN replace(cell[2:-2], '""', '"') ELSE cell END
            FOR cell IN regexp_extract_all(',' || line, ',("(?:[^"]|"")*"|[^,]*)', 1)] AS cells
    FROM (
        SELECT folder_id, file_name, unnest(lines) AS line, generate_subscripts(lines, 1) AS line_no
        FROM (SELECT *, regexp_extract_all(text, '(?:"[^"]*"|[^\r\n])+') AS lines FROM csv_texts)
    )
),
csv_files AS (
    SELECT folder_id, file_name, modified_at, header,
           CASE WHEN is_missing THEN 'missing'
                WHEN text IS NULL THEN 'not_utf8'
                WHEN header IS NULL THEN 'empty'
                WHEN widest > len(header)
                  OR (strlen(text) - strlen(replace(text, '"', ''))) % 2 = 1 THEN 'malformed'
                ELSE 'ok' END AS status,
           CASE WHEN status = 'ok' THEN lines - 1 ELSE 0 END AS records
    FROM csv_texts
    LEFT JOIN (
        SELECT folder_id, file_name, arg_min(cells, line_no) AS header,
               max(len(cells)) AS widest, count(*) AS lines
        FROM csv_lines GROUP BY ALL
    ) USING (folder_id, file_name)
),
csv_cells AS (
    SELECT folder_id, file_name, line_no, unnest(header) AS field, unnest(cells) AS cell
    FROM csv_lines JOIN csv_files USING (folder_id, file_name)
    WHERE status = 'ok' AND line_no > 1
)
