WITH /*good_ticks*/,
firsts AS (
  SELECT symbol, CAST(arg_min(price, (arrival_ts, topic, "partition", "offset")) AS VARCHAR) AS price
  FROM good GROUP BY symbol
)
SELECT coalesce(c.row_key, f.symbol) AS row_key,
       CASE WHEN c.price IS NOT NULL THEN c.price ELSE f.price END AS price
FROM price_cells c FULL OUTER JOIN firsts f ON c.row_key = f.symbol
