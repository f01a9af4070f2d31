-- with listings
-- with folded
SELECT company.key AS company_key, title.key AS title_key, region, count(*) AS listings,
       count(DISTINCT ad_id) AS ads, min(list_id) AS first_list_id,
       max(timestamp_iso) AS last_listed_ms
FROM listings
JOIN folded AS company ON company.text = company_name
JOIN folded AS title ON title.text = subject
WHERE company.key <> '' AND title.key <> ''
GROUP BY ALL
HAVING count(*) > 1
