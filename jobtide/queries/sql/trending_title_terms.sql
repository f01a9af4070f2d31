-- with cleansed
-- with folded
SELECT term, (row_number() OVER (ORDER BY (recent + 1) / (earlier + 1) DESC, term))::INT AS place,
       recent, earlier, (recent + 1) / (earlier + 1) AS growth
FROM (
    SELECT term,
           count(DISTINCT list_id)
               FILTER (listing_date BETWEEN '2024-01-24' AND '2024-01-30') AS recent,
           count(DISTINCT list_id)
               FILTER (listing_date BETWEEN '2024-01-17' AND '2024-01-23') AS earlier
    FROM cleansed JOIN terms ON text = subject
    GROUP BY term
)
WHERE recent > 0
QUALIFY place <= 50
