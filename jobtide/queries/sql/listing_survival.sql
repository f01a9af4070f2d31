WITH lives AS (
    SELECT last(category ORDER BY timestamp_iso, record_no) AS category,
           max(timestamp_iso) + 7 * 86400000 AS lapse,
           ((least(lapse, 1706659200000) - min(timestamp_iso)) // 86400000)::INT AS age_days
    FROM parsed_postings
    WHERE list_id IS NOT NULL AND timestamp_iso BETWEEN 946684800000 AND 1706659200000
    GROUP BY list_id
),
ages AS (
    SELECT category, age_days,
           sum(count(*)) OVER (PARTITION BY category ORDER BY age_days DESC)::BIGINT AS at_risk,
           count(*) FILTER (lapse < 1706659200000) AS ended_listings,
           count(*) FILTER (lapse >= 1706659200000) AS open_listings
    FROM lives
    GROUP BY category, age_days
)
SELECT *, product(1 - ended_listings / at_risk) OVER (PARTITION BY category ORDER BY age_days) AS survival
FROM ages
