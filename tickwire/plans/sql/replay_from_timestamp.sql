WITH starts AS (
  SELECT topic, "partition", min("offset") AS start_offset
  FROM topic_messages
  WHERE "timestamp" >= TIMESTAMPTZ '2024-07-01 00:00:00+00'
  GROUP BY topic, "partition"
)
SELECT m.key, m.value, m.topic, m."partition", m."offset", m."timestamp", m.timestampType
FROM topic_messages m JOIN starts s ON m.topic = s.topic AND m."partition" = s."partition"
WHERE m."offset" >= s.start_offset
