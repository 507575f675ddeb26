WITH in_force AS (
  SELECT group_id, topic, "partition", committed_offset, committed_at
  FROM (
    SELECT *, row_number() OVER (PARTITION BY group_id, topic, "partition"
                                 ORDER BY committed_at DESC, committed_offset DESC) AS rn
    FROM consumer_commits
  )
  WHERE rn = 1
),
ends AS (
  SELECT topic, "partition", max("offset") + 1 AS end_offset
  FROM topic_messages GROUP BY topic, "partition"
)
SELECT c.group_id, c.topic, c."partition", c.committed_offset, c.committed_at, e.end_offset,
       (SELECT count(*) FROM topic_messages m
        WHERE m.topic = c.topic AND m."partition" = c."partition"
          AND m."offset" >= c.committed_offset) AS lag
FROM in_force c LEFT JOIN ends e ON c.topic = e.topic AND c."partition" = e."partition"
