-- with cleansed
WITH states AS (
    SELECT list_id, timestamp_iso, subject, min_salary, max_salary
    FROM cleansed
    WHERE list_id IS NOT NULL AND timestamp_iso IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY list_id, timestamp_iso ORDER BY record_no DESC) = 1
),
marked AS (
    SELECT *, (subject, min_salary, max_salary) IS DISTINCT FROM lag((subject, min_salary, max_salary))
                  OVER (PARTITION BY list_id ORDER BY timestamp_iso) AS starts
    FROM states
),
numbered AS (
    SELECT *, (sum(starts::INT) OVER (PARTITION BY list_id ORDER BY timestamp_iso))::INT AS version_no
    FROM marked
)
SELECT list_id, version_no, subject, min_salary, max_salary, min(timestamp_iso) AS valid_from_ms,
       lead(min(timestamp_iso)) OVER (PARTITION BY list_id ORDER BY version_no) AS valid_to_ms,
       count(*) - 1 AS bumps
FROM numbered
GROUP BY list_id, version_no, subject, min_salary, max_salary
