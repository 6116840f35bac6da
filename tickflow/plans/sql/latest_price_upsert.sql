WITH /*good_ticks*/,
lasts AS (
  SELECT symbol, CAST(arg_max(price, (arrival_ts, topic, "partition", "offset")) AS VARCHAR) AS price
  FROM good GROUP BY symbol
)
SELECT coalesce(c.row_key, l.symbol) AS row_key,
       CASE WHEN l.symbol IS NOT NULL THEN l.price ELSE c.price END AS price
FROM price_cells c FULL OUTER JOIN lasts l ON c.row_key = l.symbol
