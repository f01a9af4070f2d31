-- with cleansed
WITH weeks AS (
    SELECT company_name, week, min(week) OVER (PARTITION BY company_name) AS cohort_week
    FROM (SELECT *, date_trunc('week', listing_date)::DATE AS week FROM cleansed)
    WHERE company_name IS NOT NULL AND listing_date >= '2000-01-01'
)
SELECT cohort_week, ((week - cohort_week) // 7)::INT AS weeks_since,
       count(DISTINCT company_name) AS active_employers, cohort_size,
       count(DISTINCT company_name) / cohort_size AS retained_share
FROM weeks
JOIN (
    SELECT cohort_week, count(DISTINCT company_name) AS cohort_size FROM weeks GROUP BY ALL
) USING (cohort_week)
GROUP BY cohort_week, week, cohort_size
