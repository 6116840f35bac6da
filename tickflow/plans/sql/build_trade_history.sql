WITH /*good_ticks*/,
told AS (
  SELECT symbol, name, currency, stockExchange, price, volume, last_trade_time, arrival_ts, 1 AS m, 0 AS f FROM good
  UNION ALL
  SELECT symbol, name, currency, stockExchange, price, volume, date_trunc('second', last_trade_time), arrival_ts, 0, 1
  FROM tick_files
  WHERE symbol IS NOT NULL AND name IS NOT NULL AND currency IS NOT NULL AND stockExchange IS NOT NULL
    AND price IS NOT NULL AND volume IS NOT NULL AND last_trade_time IS NOT NULL
)
SELECT symbol, name, currency, stockExchange, price, volume, last_trade_time,
       CAST(timezone('UTC', last_trade_time) AS DATE) AS trade_date, min(arrival_ts) AS first_arrival_ts,
       CAST(sum(m) AS BIGINT) AS message_count, CAST(sum(f) AS BIGINT) AS file_count
FROM told GROUP BY symbol, name, currency, stockExchange, price, volume, last_trade_time
