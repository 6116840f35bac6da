WITH commits AS (SELECT DISTINCT * FROM group_offsets),
last_commit AS (
  SELECT group_id, topic, "partition", arg_max(committed_offset, (committed_at, committed_offset)) AS committed_offset
  FROM commits GROUP BY ALL
),
ends AS (SELECT topic, "partition", max("offset") + 1 AS end_offset FROM tick_messages GROUP BY ALL),
groups AS (SELECT DISTINCT group_id, topic FROM commits)
SELECT g.group_id, g.topic, e."partition", c.committed_offset, e.end_offset, e.end_offset - c.committed_offset AS lag
FROM groups g JOIN ends e ON g.topic = e.topic
LEFT JOIN last_commit c ON c.group_id = g.group_id AND c.topic = g.topic AND c."partition" = e."partition"
