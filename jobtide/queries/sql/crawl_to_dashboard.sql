-- with landed
WITH cells AS (
    SELECT stamp,
           [CASE WHEN cell NOT IN ('', 'NA', 'N/A', 'NaN', 'null', 'None') THEN cell END
            FOR cell IN json_extract_string(ad, ['region', 'list_id', 'min_salary', 'max_salary'])
           ] AS cell
    FROM landed
),
served AS (
    SELECT regexp_replace(cell[1], '\.0$', '') AS region,
           regexp_replace(cell[2], '\.0$', '') AS list_id,
           (coalesce(try_cast(cell[3] AS FLOAT), 0) + coalesce(try_cast(cell[4] AS FLOAT), 0))::DOUBLE
               / 2 AS average_salary,
           stamp
    FROM cells
)
SELECT region,
       CASE WHEN average_salary < 10000000 THEN 'Entry'
            WHEN average_salary < 25000000 THEN 'Mid-level'
            ELSE 'Senior' END AS salary_tier,
       count(*) AS postings, count(DISTINCT list_id) AS listings, avg(average_salary) AS mean_salary,
       count(*) FILTER (stamp >= '2024-01-24') AS live_postings
FROM served
GROUP BY ALL
