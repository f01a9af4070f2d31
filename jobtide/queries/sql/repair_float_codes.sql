WITH examined AS (
    SELECT DISTINCT record_no, ad_id, list_id, region, category,
           [CASE WHEN regexp_full_match(code, '\d+\.\d+(E\d+)?')
                  AND try_cast(code AS DECIMAL(38, 20)) % 1 = 0
                 THEN try_cast(code AS DECIMAL(38, 20))::BIGINT::VARCHAR END
            FOR code IN [ad_id, list_id, region, category]] AS fixed
    FROM parsed_postings
)
SELECT record_no, coalesce(fixed[1], ad_id) AS ad_id, coalesce(fixed[2], list_id) AS list_id,
       coalesce(fixed[3], region) AS region, coalesce(fixed[4], category) AS category,
       list_count(fixed)::INT AS repaired
FROM examined
WHERE repaired > 0
