SELECT msg_offset, make_timestamp(epoch_us(sent_at)) AS sent_at, try(decode(msg_key)) AS key_text,
       try(decode(msg_value)) AS value_text, octet_length(msg_value) AS value_bytes
FROM raw_messages
