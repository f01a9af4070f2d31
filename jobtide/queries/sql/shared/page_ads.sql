-- The good pages, the ads on them, and the page at which each crawl stops.
good_pages AS (
    SELECT * FROM listing_pages WHERE status < 400 AND try(json_type(body)) = 'OBJECT'
),
page_ads AS (
    SELECT crawl_id, page, fetched_at, ad,
           row_number() OVER (PARTITION BY crawl_id, page ORDER BY item_no) - 1 AS position,
           coalesce(
               (ad ->> 'category') = '13010'
               OR (json_type(ad, 'category') = 'DOUBLE' AND (ad ->> 'category') = '13010.0'),
               false) AS in_category,
           CASE WHEN json_type(ad, 'list_time') IN ('BIGINT', 'UBIGINT')
                THEN nullif(try_cast(ad ->> 'list_time' AS BIGINT), 0) END AS list_time_ms,
           strftime(epoch_ms(
               CASE WHEN list_time_ms BETWEEN -62135596800000 AND 253402300799999
                    THEN list_time_ms ELSE 1706659200000 END), '%Y-%m-%dT%H:%M:%S') AS stamp
    FROM (
        SELECT crawl_id, page, fetched_at,
               unnest(items) AS ad, generate_subscripts(items, 1) AS item_no
        FROM (SELECT *, try(json_extract(body, '$.ads[*]')) AS items FROM good_pages)
    )
    WHERE json_type(ad) = 'OBJECT'
),
stops AS (
    SELECT crawl_id, min(page) AS stop_page
    FROM good_pages ANTI JOIN page_ads USING (crawl_id, page)
    GROUP BY crawl_id
)
