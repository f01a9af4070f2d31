SELECT as_of, region, count(*) AS postings, count(DISTINCT list_id) AS listings,
       count(DISTINCT company_name) AS employers
FROM generate_series(TIMESTAMP '2023-12-05', TIMESTAMP '2024-01-31', INTERVAL 1 DAY) AS days(as_of)
JOIN parsed_postings
  ON epoch_us(received_at) < epoch_us(as_of) AND timestamp_iso >= epoch_ms(as_of) - 604800000
GROUP BY ALL
