-- with listings
SELECT region, category, sum(own)::BIGINT AS listings, count(*) AS employers,
       max(own) / sum(own) AS top_share, list_sum(max(own, 4)) / sum(own) AS top4_share,
       sum(own * own) / (sum(own) * sum(own)) AS concentration
FROM (
    SELECT region, category, count(*) AS own
    FROM listings WHERE company_name IS NOT NULL GROUP BY region, category, company_name
)
GROUP BY ALL
