SELECT topic, count(*) AS messages,
       count(*) FILTER (WHERE value IS NULL) AS null_values,
       count(key) AS keyed,
       coalesce(sum(octet_length(value)), 0) AS value_bytes,
       coalesce(sum(octet_length(key)), 0) AS key_bytes,
       max(octet_length(value)) AS max_value_bytes
FROM topic_messages
GROUP BY topic
