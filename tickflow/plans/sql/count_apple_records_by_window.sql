WITH /*good_ticks*/,
t AS (
  SELECT symbol, name, currency, stockExchange, price, volume, last_trade_time,
         CAST(floor(epoch_us(arrival_ts) / 1000000) AS BIGINT) AS s
  FROM good WHERE name = 'Apple'
),
w AS (SELECT *, unnest(range(s + 1, s + 6)) AS e FROM t)
SELECT to_timestamp(e) AS window_end, symbol, name, currency, stockExchange, price, volume,
       last_trade_time, count(*) AS record_count
FROM w WHERE e % 3 = 0
GROUP BY e, symbol, name, currency, stockExchange, price, volume, last_trade_time
