WITH RECURSIVE
uses AS (SELECT DISTINCT list_id, ad_id FROM parsed_postings WHERE list_id IS NOT NULL),
reach(list_id, reached) AS (
    SELECT list_id, list_id FROM uses
    UNION
    SELECT reach.list_id, there.list_id
    FROM reach JOIN uses AS here ON here.list_id = reached JOIN uses AS there USING (ad_id)
)
SELECT reach.list_id, min(reached) AS chain_id, count(DISTINCT reached) AS chain_listings,
       count(DISTINCT ad_id) AS chain_ads
FROM reach JOIN uses ON uses.list_id = reached
GROUP BY reach.list_id
