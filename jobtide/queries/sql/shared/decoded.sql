-- Every raw message with its cleansed fields and what is wrong with it.
payloads AS (
    SELECT *, CASE WHEN try(json_type(text)) = 'OBJECT' THEN text END AS object
    FROM (
        SELECT * REPLACE (make_timestamp(epoch_us(sent_at)) AS sent_at),
               try(decode(msg_value)) AS text
        FROM raw_messages
    )
),
typed_payloads AS (
    SELECT *,
           CASE WHEN json_type(object, 'min_salary') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
                THEN coalesce(try_cast(object ->> 'min_salary' AS FLOAT), 'inf') END AS low,
           CASE WHEN json_type(object, 'max_salary') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
                THEN coalesce(try_cast(object ->> 'max_salary' AS FLOAT), 'inf') END AS high,
           CASE WHEN json_type(object, 'timestamp_iso') IN ('BIGINT', 'UBIGINT')
                THEN try_cast(object ->> 'timestamp_iso' AS BIGINT) END AS timestamp_iso,
           CASE WHEN json_type(object, 'list_id') IN ('VARCHAR', 'BIGINT', 'UBIGINT')
                THEN object ->> 'list_id' END AS plain_list_id
    FROM payloads
),
decoded AS (
    SELECT *,
           object ->> 'ad_id' AS ad_id,
           object ->> 'list_id' AS list_id,
           object ->> 'subject' AS subject,
           object ->> 'company_name' AS company_name,
           object ->> 'region' AS region,
           object ->> 'category' AS category,
           coalesce(low, 0)::FLOAT AS min_salary,
           coalesce(high, 0)::FLOAT AS max_salary,
           (min_salary + max_salary)::DOUBLE / 2 AS average_salary,
           CASE WHEN average_salary < 10000000 THEN 'Entry'
                WHEN average_salary < 25000000 THEN 'Mid-level'
                ELSE 'Senior' END AS salary_tier,
           CASE WHEN msg_value IS NULL OR regexp_full_match(text, '[ \t\r\n]*') THEN 'empty'
                WHEN object IS NULL THEN 'malformed'
                WHEN (low IS NULL AND (object ->> 'min_salary') IS NOT NULL)
                  OR (high IS NULL AND (object ->> 'max_salary') IS NOT NULL) THEN 'bad_salary'
                WHEN timestamp_iso IS NULL AND (object ->> 'timestamp_iso') IS NOT NULL
                THEN 'bad_time' END AS fault
    FROM typed_payloads
)
