WITH m AS (SELECT DISTINCT topic, "partition", "offset", arrival_ts FROM tick_messages),
per_second AS (
  SELECT CAST(floor(epoch_us(arrival_ts) / 1000000) AS BIGINT) AS s, count(*) AS n FROM m GROUP BY s
)
SELECT to_timestamp(s + 1) AS batch_end, CAST(sum(n) OVER (ORDER BY s) AS BIGINT) AS message_count
FROM per_second
