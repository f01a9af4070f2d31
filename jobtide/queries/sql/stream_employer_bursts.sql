-- with cleansed
WITH moments AS (
    SELECT company_name, listed_at, count(*) AS postings,
           listed_at > lag(listed_at) OVER (PARTITION BY company_name ORDER BY listed_at)
                       + INTERVAL 30 MINUTES AS after_pause
    FROM cleansed
    WHERE company_name IS NOT NULL AND listed_at IS NOT NULL
    GROUP BY company_name, listed_at
)
SELECT company_name, min(listed_at) AS burst_start, max(listed_at) AS burst_end,
       sum(postings)::BIGINT AS postings
FROM (
    SELECT *, count(*) FILTER (after_pause) OVER (PARTITION BY company_name ORDER BY listed_at) AS burst
    FROM moments
)
GROUP BY company_name, burst
HAVING sum(postings) >= 3
