SELECT seq, symbol, arrival_ts, last_trade_time,
       CAST(epoch_us(arrival_ts) - epoch_us(last_trade_time) AS DOUBLE) / 1e6 AS lag_seconds
FROM tick_files
WHERE last_trade_time IS NOT NULL
  AND CAST(epoch_us(arrival_ts) - epoch_us(last_trade_time) AS DOUBLE) / 1e6 > 60
