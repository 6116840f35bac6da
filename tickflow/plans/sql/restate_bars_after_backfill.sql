WITH /*good_ticks*/,
trades AS (
  SELECT symbol, price, volume, last_trade_time, date_trunc('minute', last_trade_time) AS minute_start,
         min((arrival_ts, topic, "partition", "offset")) AS first_message,
         min((arrival_ts, topic, "partition", "offset")) FILTER (WHERE topic = 'mkt.ticks.v1') AS live_message
  FROM good WHERE topic IN ('mkt.ticks.v1', 'mkt.ticks.backfill')
  GROUP BY symbol, name, currency, stockExchange, price, volume, last_trade_time
)
SELECT symbol, minute_start,
       arg_min(price, (last_trade_time, first_message)) AS open, max(price) AS high, min(price) AS low,
       arg_max(price, (last_trade_time, first_message)) AS close, CAST(sum(volume) AS BIGINT) AS volume,
       arg_min(price, (last_trade_time, live_message)) FILTER (WHERE live_message IS NOT NULL) AS old_open,
       max(price) FILTER (WHERE live_message IS NOT NULL) AS old_high,
       min(price) FILTER (WHERE live_message IS NOT NULL) AS old_low,
       arg_max(price, (last_trade_time, live_message)) FILTER (WHERE live_message IS NOT NULL) AS old_close,
       CAST(sum(volume) FILTER (WHERE live_message IS NOT NULL) AS BIGINT) AS old_volume
FROM trades GROUP BY symbol, minute_start HAVING count(*) FILTER (WHERE live_message IS NULL) > 0
