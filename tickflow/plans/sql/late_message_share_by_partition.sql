WITH m AS (SELECT DISTINCT topic, "partition", "offset", arrival_ts FROM tick_messages),
marked AS (
  SELECT *, max(arrival_ts) OVER (
    PARTITION BY topic, "partition" ORDER BY "offset" ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS mark
  FROM m
)
SELECT topic, "partition", count(*) AS message_count,
       count(*) FILTER (WHERE arrival_ts < mark) AS late_count,
       count(*) FILTER (WHERE arrival_ts < mark) / count(*) AS late_share,
       max(epoch_us(mark) - epoch_us(arrival_ts)) FILTER (WHERE arrival_ts < mark) AS max_lateness_us
FROM marked GROUP BY ALL
