-- with page_ads
WITH sightings AS (
    SELECT crawl_id, ad ->> 'list_id' AS list_id,
           [ad ->> 'list_time', ad ->> 'subject', ad ->> 'min_salary', ad ->> 'max_salary'] AS seen
    FROM page_ads
    WHERE list_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY crawl_id, list_id ORDER BY page, position) = 1
)
SELECT crawl_id, list_id, CASE WHEN before IS NULL THEN 'new' ELSE 'changed' END AS change_type,
       seen[1] AS list_time, seen[2] AS subject, seen[3] AS min_salary, seen[4] AS max_salary
FROM (SELECT *, lag(seen) OVER (PARTITION BY list_id ORDER BY crawl_id) AS before FROM sightings)
WHERE seen IS DISTINCT FROM before
