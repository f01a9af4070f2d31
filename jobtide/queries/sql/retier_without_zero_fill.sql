WITH averages AS (
    SELECT category,
           [(coalesce(low, 0) + coalesce(high, 0))::DOUBLE / 2,
            coalesce((low + high)::DOUBLE / 2, low, high)] AS averages
    FROM (
        SELECT category,
               CASE WHEN NOT isnan(min_salary) THEN min_salary END AS low,
               CASE WHEN NOT isnan(max_salary) THEN max_salary END AS high
        FROM parsed_postings
    )
),
tiered AS (
    SELECT category,
           [CASE WHEN average IS NULL THEN 'Undefined'
                 WHEN average < 10000000 THEN 'Entry'
                 WHEN average < 25000000 THEN 'Mid-level'
                 ELSE 'Senior' END FOR average IN averages] AS tiers
    FROM averages
)
SELECT category, tiers[1] AS salary_tier, tiers[2] AS stated_tier, count(*) AS postings,
       count(*) / sum(count(*)) OVER (PARTITION BY category) AS share
FROM tiered
GROUP BY category, tiers
