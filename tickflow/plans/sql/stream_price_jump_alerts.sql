WITH /*good_ticks*/,
ordered AS (
  SELECT "partition", "offset", symbol, arrival_ts, price,
         lag(price) OVER (PARTITION BY symbol ORDER BY arrival_ts, "partition", "offset") AS old_price
  FROM good WHERE topic = 'mkt.ticks.v1'
)
SELECT *, (CAST(price AS DOUBLE) - old_price) / nullif(CAST(old_price AS DOUBLE), 0) AS change
FROM ordered
WHERE price <> old_price AND 10 * abs(CAST(price AS DOUBLE) - old_price) >= abs(CAST(old_price AS DOUBLE))
