WITH /*good_ticks*/,
starts AS (
  SELECT topic, "partition", arg_max(committed_offset, (committed_at, committed_offset)) AS start_offset
  FROM group_offsets WHERE group_id = 'quote-relay' AND topic = 'mkt.ticks.v1' GROUP BY ALL
)
SELECT s.topic, s."partition", s.start_offset, coalesce(max(c."offset") + 1, s.start_offset) AS committed_offset,
       count(c."offset") AS message_count, count(*) FILTER (WHERE c.good) AS quote_count
FROM starts s LEFT JOIN checked c
  ON c.topic = s.topic AND c."partition" = s."partition" AND c."offset" >= s.start_offset
GROUP BY s.topic, s."partition", s.start_offset
