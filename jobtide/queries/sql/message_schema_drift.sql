-- with decoded
WITH objects AS (
    SELECT sent_at::DATE AS sent_date, object, count(*) OVER (PARTITION BY sent_at::DATE) AS total
    FROM payloads WHERE object IS NOT NULL
)
SELECT sent_date, field,
       CASE WHEN type IN ('BIGINT', 'UBIGINT') THEN 'integer'
            WHEN type = 'DOUBLE' THEN 'decimal'
            WHEN type = 'VARCHAR' THEN 'string'
            ELSE lower(type) END AS json_type,
       count(*) AS messages, count(*) / max(total) AS share,
       field IN ('ad_id', 'list_id', 'subject', 'company_name', 'region', 'category',
                 'min_salary', 'max_salary', 'timestamp_iso') AS declared
FROM (
    SELECT sent_date, total,
           unnest(json_keys(object)) AS field, unnest(json_type(object, '$.*')) AS type
    FROM objects
)
GROUP BY ALL
