-- with cleansed
SELECT *, postings / sum(postings) OVER (PARTITION BY category) AS share,
       sum(postings) OVER (PARTITION BY category ORDER BY bucket_start)
           / sum(postings) OVER (PARTITION BY category) AS cumulative_share
FROM (
    SELECT category,
           CASE WHEN average_salary < 0 THEN -1000000
                WHEN average_salary >= 100000000 THEN 100000000
                ELSE floor(average_salary / 1000000)::BIGINT * 1000000 END AS bucket_start,
           count(*) AS postings
    FROM cleansed WHERE isfinite(average_salary) GROUP BY ALL
)
