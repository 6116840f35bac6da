WITH m AS (SELECT DISTINCT topic, "partition", "offset", arrival_ts FROM tick_messages),
marked AS (
  SELECT *, max(arrival_ts) OVER (
    PARTITION BY topic, "partition" ORDER BY "offset" ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS mark
  FROM m
)
SELECT topic, "partition", "offset", arrival_ts, epoch_us(mark) - epoch_us(arrival_ts) AS lateness_us
FROM marked WHERE arrival_ts < mark
