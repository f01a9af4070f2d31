-- Every logged posting with filled bounds, average salary, tier, pay and listing date.
cleansed AS (
    SELECT * EXCLUDE (low, high) REPLACE (low AS min_salary, high AS max_salary),
           (low + high)::DOUBLE / 2 AS average_salary,
           CASE WHEN average_salary < 10000000 THEN 'Entry'
                WHEN average_salary < 25000000 THEN 'Mid-level'
                ELSE 'Senior' END AS salary_tier,
           CASE WHEN low > 0 AND high > 0 AND isfinite(low) AND isfinite(high)
                THEN average_salary END AS pay,
           CASE WHEN timestamp_iso BETWEEN 0 AND 253402300799999
                THEN epoch_ms(timestamp_iso) END AS listed_at,
           listed_at::DATE AS listing_date
    FROM (
        SELECT *,
               (CASE WHEN NOT isnan(min_salary) THEN min_salary ELSE 0 END)::FLOAT AS low,
               (CASE WHEN NOT isnan(max_salary) THEN max_salary ELSE 0 END)::FLOAT AS high
        FROM parsed_postings
    )
)
