SELECT topic, "partition", count(*) AS messages,
       min("offset") AS first_offset, max("offset") AS last_offset,
       max("offset") + 1 AS next_offset,
       min("timestamp") AS min_timestamp, max("timestamp") AS max_timestamp
FROM topic_messages
GROUP BY topic, "partition"
