SELECT unnest(['cleansed_topic', 'throughput']) AS output,
       (SELECT count(*) FROM raw_messages) AS messages
