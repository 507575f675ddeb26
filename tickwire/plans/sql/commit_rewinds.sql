SELECT group_id, topic, "partition", committed_at, committed_offset, previous_offset,
       previous_offset - committed_offset AS rewound
FROM (
  SELECT *, lag(committed_offset) OVER (PARTITION BY group_id, topic, "partition"
                                        ORDER BY committed_at, committed_offset) AS previous_offset
  FROM (SELECT DISTINCT group_id, topic, "partition", committed_at, committed_offset
        FROM consumer_commits)
)
WHERE committed_offset < previous_offset
