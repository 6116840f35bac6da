WITH /*good_ticks*/,
t AS (SELECT *, CAST(floor(epoch_us(arrival_ts) / 1000000) AS BIGINT) AS s FROM good),
w AS (SELECT *, unnest(range(s + 1, s + 6)) AS e FROM t),
counted AS (
  SELECT symbol, name, currency, stockExchange, price, volume, last_trade_time, e, count(*) AS n
  FROM w WHERE e % 3 = 0 GROUP BY ALL
)
SELECT symbol, name, currency, stockExchange, price, volume, last_trade_time,
       to_timestamp(min(e)) AS first_window_end, max(n) AS peak_count
FROM counted WHERE n > 1
GROUP BY symbol, name, currency, stockExchange, price, volume, last_trade_time
