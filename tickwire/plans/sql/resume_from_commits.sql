WITH in_force AS (
  SELECT topic, "partition", committed_offset
  FROM (
    SELECT *, row_number() OVER (PARTITION BY topic, "partition"
                                 ORDER BY committed_at DESC, committed_offset DESC) AS rn
    FROM consumer_commits WHERE group_id = 'bars-ingest'
  )
  WHERE rn = 1
),
earliest AS (
  SELECT topic, "partition", min("offset") AS first_offset
  FROM topic_messages GROUP BY topic, "partition"
)
SELECT m.key, m.value, m.topic, m."partition", m."offset", m."timestamp", m.timestampType
FROM topic_messages m
JOIN earliest e ON m.topic = e.topic AND m."partition" = e."partition"
LEFT JOIN in_force c ON m.topic = c.topic AND m."partition" = c."partition"
WHERE m."offset" >= coalesce(c.committed_offset, e.first_offset)
