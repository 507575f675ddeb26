SELECT topic, "partition", "offset", previous_offset
FROM (
  SELECT topic, "partition", "offset", key, value,
         lag("offset") OVER w AS previous_offset,
         lag(key) OVER w AS previous_key,
         lag(value) OVER w AS previous_value
  FROM topic_messages
  WINDOW w AS (PARTITION BY topic, "partition" ORDER BY "offset")
)
WHERE previous_offset IS NOT NULL
  AND key IS NOT DISTINCT FROM previous_key
  AND value IS NOT DISTINCT FROM previous_value
