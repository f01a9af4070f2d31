SELECT make_timestamp(epoch_us(received_at))::DATE AS received_date,
       count(*) AS postings,
       count(*) - count(DISTINCT record_no) AS repeated,
       count(*) FILTER (list_id IS NULL) AS no_list_id,
       count(*) FILTER (replace(coalesce(company_name, ''), ' ', '') = '') AS no_company,
       count(*) FILTER (region IS NULL OR category IS NULL) AS no_dimension,
       count(*) FILTER (low IS NULL AND high IS NULL) AS no_salary,
       count(*) FILTER ((low IS NULL) <> (high IS NULL)) AS one_bound,
       count(*) FILTER (low > high) AS inverted,
       count(*) FILTER (low < 0 OR high < 0) AS negative,
       count(*) FILTER (timestamp_iso IS NULL) AS no_time,
       count(*) FILTER (timestamp_iso::HUGEINT * 1000 > epoch_us(received_at)) AS future_time
FROM (
    SELECT *,
           CASE WHEN NOT isnan(min_salary) THEN min_salary END AS low,
           CASE WHEN NOT isnan(max_salary) THEN max_salary END AS high
    FROM parsed_postings
)
GROUP BY received_date
