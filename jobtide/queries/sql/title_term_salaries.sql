-- with listings
-- with folded
SELECT term, count(*) AS listings, avg(pay) AS mean_pay, median(pay) AS median_pay
FROM listings JOIN terms ON text = subject
WHERE pay IS NOT NULL
GROUP BY term
HAVING count(*) >= 10
