WITH /*good_ticks*/,
ranked AS (
  SELECT *, row_number() OVER (
    PARTITION BY symbol, name, currency, stockExchange, price, volume, last_trade_time
    ORDER BY arrival_ts, topic COLLATE "C", "partition", "offset") AS rn
  FROM good
)
SELECT topic, "partition", "offset", arrival_ts, symbol, name, currency, stockExchange, price, volume, last_trade_time
FROM ranked WHERE rn = 1
