WITH ticks AS (
  SELECT symbol, sector, arrival_ts, seq, CAST(price AS DOUBLE) AS price, epoch_us(arrival_ts) // 60000000 + 1 AS m
  FROM tick_files JOIN listings USING (symbol) WHERE price > 0 AND isfinite(price)
),
base AS (SELECT symbol, sector, arg_min(price, (arrival_ts, seq)) AS base FROM ticks GROUP BY ALL),
closing AS (SELECT symbol, m, arg_max(price, (arrival_ts, seq)) AS price FROM ticks GROUP BY ALL),
minutes AS (SELECT unnest(range(min(m), max(m) + 1)) AS m FROM ticks),
grid AS (SELECT * FROM minutes CROSS JOIN base)
SELECT to_timestamp(g.m * 60) AS minute_end, g.sector, 100 * avg(c.price / g.base) AS index_value, count(*) AS symbol_count
FROM grid g ASOF JOIN closing c ON g.symbol = c.symbol AND g.m >= c.m
GROUP BY g.m, g.sector
