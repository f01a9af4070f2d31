-- with cleansed
WITH counted AS (
    SELECT *, date_trunc('week', listing_date)::DATE AS week_start
    FROM cleansed
    WHERE list_id IS NOT NULL AND company_name IS NOT NULL AND region IS NOT NULL
      AND category IS NOT NULL AND isfinite(pay)
      AND timestamp_iso BETWEEN 946684800000 AND 1706659200000
    QUALIFY row_number() OVER (
        PARTITION BY list_id, week_start ORDER BY timestamp_iso DESC, record_no DESC) = 1
),
cells AS (
    SELECT category, company_name, region, week_start, count(*) AS listings, avg(pay) AS pay
    FROM counted
    GROUP BY ALL
),
weeks AS (
    SELECT category, week_start, sum(cells.listings)::BIGINT AS listings,
           count(earlier.pay) AS matched_cells, geomean(cells.pay / earlier.pay) AS pay_ratio
    FROM cells
    LEFT JOIN (SELECT * REPLACE (week_start + 7 AS week_start) FROM cells) earlier
        USING (category, company_name, region, week_start)
    GROUP BY ALL
)
SELECT *, 100 * coalesce(product(pay_ratio) OVER (PARTITION BY category ORDER BY week_start), 1) AS pay_index
FROM weeks
