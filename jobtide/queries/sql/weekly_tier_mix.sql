-- with cleansed
WITH weeks AS (
    SELECT category, date_trunc('week', listing_date)::DATE AS week_start,
           count(*) FILTER (salary_tier = 'Entry') AS entry_postings,
           count(*) FILTER (salary_tier = 'Mid-level') AS mid_postings,
           count(*) FILTER (salary_tier = 'Senior') AS senior_postings,
           count(*) FILTER (salary_tier = 'Senior') / count(*) AS senior_share
    FROM cleansed WHERE listing_date IS NOT NULL GROUP BY ALL
)
SELECT this.*, before.senior_share AS previous_senior_share
FROM weeks AS this
LEFT JOIN weeks AS before
  ON before.category IS NOT DISTINCT FROM this.category AND before.week_start = this.week_start - 7
