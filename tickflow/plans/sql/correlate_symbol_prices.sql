WITH ticks AS (
  SELECT symbol, arrival_ts, seq, CAST(price AS DOUBLE) AS price, epoch_us(arrival_ts) // 60000000 + 1 AS m
  FROM tick_files WHERE symbol IS NOT NULL AND price > 0 AND isfinite(price)
),
closing AS (SELECT symbol, m, arg_max(price, (arrival_ts, seq)) AS price FROM ticks GROUP BY ALL),
grid AS (
  SELECT s.symbol, r.m FROM (SELECT DISTINCT symbol FROM ticks) s
  CROSS JOIN (SELECT unnest(range(min(m), max(m) + 1)) AS m FROM ticks) r
),
known AS (SELECT g.symbol, g.m, c.price FROM grid g ASOF LEFT JOIN closing c ON g.symbol = c.symbol AND g.m >= c.m),
changes AS (SELECT symbol, m, price / lag(price) OVER (PARTITION BY symbol ORDER BY m) - 1 AS d FROM known)
SELECT a.symbol AS symbol_a, b.symbol AS symbol_b, count(a.d + b.d) AS minute_count,
       CASE WHEN min(a.d) FILTER (b.d IS NOT NULL) < max(a.d) FILTER (b.d IS NOT NULL)
             AND min(b.d) FILTER (a.d IS NOT NULL) < max(b.d) FILTER (a.d IS NOT NULL) THEN corr(a.d, b.d) END AS correlation
FROM changes a JOIN changes b ON a.m = b.m AND a.symbol < b.symbol
GROUP BY ALL
