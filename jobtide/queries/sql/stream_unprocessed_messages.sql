SELECT msg_offset, key AS list_id, make_timestamp(epoch_us(sent_at)) AS sent_at
FROM (SELECT *, try(decode(msg_key)) AS key FROM raw_messages) AS message
WHERE regexp_full_match(key, '[0-9]+') AND NOT EXISTS (
    FROM parsed_postings AS record
    WHERE record.list_id = message.key
      AND epoch_us(record.received_at) - epoch_us(message.sent_at) BETWEEN 0 AND 600000000
)
