-- with cleansed
WITH stored AS (
    SELECT *, unnest(CASE WHEN timestamp_iso >= 1706054400000 THEN [1, 2, 3, 5] ELSE [1, 5] END) AS step_no
    FROM cleansed
)
SELECT step_no, command, command <> 'drop' AS table_exists, count(record_no) AS postings,
       count(DISTINCT list_id) AS listings,
       count(*) FILTER (salary_tier = 'Senior') AS senior_postings, min(timestamp_iso) AS oldest_ms
FROM (VALUES (1, 'load'), (2, 'expire'), (3, 'compact'), (4, 'migrate'), (5, 'load'), (6, 'drop'),
             (7, 'drop')) steps(step_no, command)
LEFT JOIN stored USING (step_no)
GROUP BY step_no, command
