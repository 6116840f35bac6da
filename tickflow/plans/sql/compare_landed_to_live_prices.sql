WITH /*good_ticks*/,
live AS (
  SELECT symbol, arrival_ts, arg_max(price, ("partition", "offset")) AS price
  FROM good WHERE topic = 'mkt.ticks.v1' GROUP BY symbol, arrival_ts
)
SELECT f.seq, f.symbol, f.arrival_ts, f.price, l.price AS live_price, l.arrival_ts AS live_arrival_ts,
       CAST(f.price AS DOUBLE) - CAST(l.price AS DOUBLE) AS price_gap
FROM (SELECT * FROM tick_files WHERE symbol IS NOT NULL AND price IS NOT NULL) f
ASOF LEFT JOIN live l ON f.symbol = l.symbol AND f.arrival_ts >= l.arrival_ts
