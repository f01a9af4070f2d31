-- with decoded
SELECT msg_offset, sent_at, (fault IS NULL)::INT AS success, (fault IS NOT NULL)::INT AS failure
FROM decoded
