-- with decoded
SELECT sent_at::DATE AS sent_date,
       CASE WHEN coalesce(octet_length(msg_key), 0) = 0 THEN 'no_key'
            WHEN msg_key = encode('None') THEN 'placeholder'
            WHEN plain_list_id IS NULL THEN 'no_list_id'
            WHEN msg_key = encode(plain_list_id) THEN 'match'
            WHEN msg_key = encode(plain_list_id || '.0') THEN 'float_form'
            ELSE 'mismatch' END AS verdict,
       count(*) AS messages, count(DISTINCT msg_key) AS distinct_keys
FROM decoded
GROUP BY ALL
