SELECT msg_offset, try(decode(msg_value)) AS value_text FROM raw_messages
