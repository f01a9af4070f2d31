-- with decoded
SELECT msg_offset, sent_at, fault AS reason, octet_length(msg_value) AS value_bytes
FROM decoded
WHERE fault IS NOT NULL
