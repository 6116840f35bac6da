WITH last_commit AS (
  SELECT topic, "partition", arg_max(committed_offset, (committed_at, committed_offset)) AS committed_offset
  FROM group_offsets WHERE group_id = 'quote-relay' AND topic = 'mkt.ticks.v1' GROUP BY ALL
),
ends AS (SELECT topic, "partition", max("offset") + 1 AS end_offset FROM tick_messages WHERE topic = 'mkt.ticks.v1' GROUP BY ALL),
starts AS (
  SELECT e.topic, e."partition", coalesce(c.committed_offset, e.end_offset) AS start_offset
  FROM ends e LEFT JOIN last_commit c ON c.topic = e.topic AND c."partition" = e."partition"
),
read AS (
  SELECT m.topic, m."partition", max(m."offset") + 1 AS next_offset
  FROM tick_messages m JOIN starts s ON m.topic = s.topic AND m."partition" = s."partition"
  WHERE m."offset" >= s.start_offset GROUP BY ALL
)
SELECT 'quote-relay' AS group_id, coalesce(r.topic, c.topic) AS topic, coalesce(r."partition", c."partition") AS "partition",
       coalesce(r.next_offset, c.committed_offset) AS committed_offset
FROM read r FULL OUTER JOIN last_commit c ON r.topic = c.topic AND r."partition" = c."partition"
