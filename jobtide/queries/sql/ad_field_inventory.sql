-- with page_ads
WITH uses AS (
    SELECT fetched_at, unnest(json_keys(ad)) AS field, unnest(json_type(ad, '$.*')) AS type
    FROM page_ads
),
named AS (
    SELECT *, CASE WHEN type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
                   WHEN type = 'VARCHAR' THEN 'string'
                   WHEN type <> 'NULL' THEN lower(type) END AS kind
    FROM uses
)
SELECT field, count(kind) AS filled_ads, count(*) - count(kind) AS null_ads,
       (SELECT count(*) FROM page_ads) - count(*) AS absent_ads,
       coalesce(string_agg(DISTINCT kind, ',' ORDER BY kind), '') AS json_types,
       make_timestamp(epoch_us(min(fetched_at))) AS first_seen,
       make_timestamp(epoch_us(max(fetched_at))) AS last_seen
FROM named
GROUP BY field
