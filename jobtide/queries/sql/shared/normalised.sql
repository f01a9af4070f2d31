-- with csv_files
-- with json_files
-- The posting fields that ingestion makes of each record of the readable chunks of both kinds.
typed_cells AS (
    SELECT *,
           CASE WHEN cell NOT IN ('', 'NA', 'N/A', 'NaN', 'null', 'None') THEN cell END AS text,
           regexp_replace(text, '\.0$', '') AS code,
           CASE WHEN regexp_full_match(cell, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
                 AND isfinite(try_cast(cell AS DOUBLE)) THEN try_cast(cell AS DOUBLE) END AS number,
           CASE WHEN regexp_full_match(cell, '\d{4}-\d\d-\d\d([T ][\d:.]+(Z|[+-][\d:]+)?)?')
                THEN epoch_ms(date_trunc('millisecond', CASE
                    WHEN regexp_matches(cell, '[T ].*[Z+-]')
                    THEN make_timestamp(epoch_us(try_cast(cell AS TIMESTAMPTZ)))
                    ELSE try_cast(cell AS TIMESTAMP) END)) END AS time_ms
    FROM (FROM csv_cells UNION ALL FROM json_cells)
),
normalised AS (
    SELECT folder_id, file_name,
           max(code) FILTER (field = 'list_id') AS msg_key,
           max(code) FILTER (field = 'ad_id') AS ad_id,
           max(code) FILTER (field = 'list_id') AS list_id,
           max(text) FILTER (field = 'subject') AS subject,
           max(text) FILTER (field = 'company_name') AS company_name,
           max(code) FILTER (field = 'region') AS region,
           max(code) FILTER (field = 'category') AS category,
           max(number) FILTER (field = 'min_salary') AS min_salary,
           max(number) FILTER (field = 'max_salary') AS max_salary,
           coalesce(max(time_ms) FILTER (field = 'timestamp_iso'), 1706659200000) AS timestamp_iso
    FROM typed_cells
    GROUP BY folder_id, file_name, line_no
),
ingested AS (SELECT * FROM normalised WHERE file_name GLOB '*.csv')
