SELECT key, value, topic, "partition", "offset", "timestamp"
FROM (
  SELECT *, row_number() OVER (PARTITION BY topic, "partition", key ORDER BY "offset" DESC) AS rn
  FROM topic_messages
  WHERE key IS NOT NULL
)
WHERE rn = 1 AND value IS NOT NULL
