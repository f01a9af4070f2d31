-- with normalised
SELECT msg_key, count(*) AS messages FROM ingested GROUP BY msg_key
