WITH /*good_ticks*/,
t AS (
  SELECT topic, "partition", "offset", symbol, name, volume,
         CAST(floor(epoch_us(arrival_ts) / 1000000) AS BIGINT) AS s
  FROM good
),
long_w AS (
  SELECT symbol, e, sum(volume) AS v
  FROM (SELECT symbol, volume, unnest(range(s + 1, s + 31)) AS e FROM t)
  GROUP BY symbol, e
),
short_w AS (SELECT topic, "partition", "offset", symbol, name, unnest(range(s + 1, s + 6)) AS e FROM t),
joined AS (
  SELECT short_w.*, CAST(v AS BIGINT) AS volume_30s
  FROM short_w JOIN long_w ON short_w.symbol = long_w.symbol AND short_w.e = long_w.e
),
ranked AS (
  SELECT *, row_number() OVER (
    PARTITION BY e ORDER BY volume_30s DESC, symbol COLLATE "C" ASC, topic COLLATE "C", "partition", "offset") AS rank
  FROM joined
)
SELECT to_timestamp(e) AS window_end, CAST(rank AS INTEGER) AS rank, symbol, name, volume_30s,
       topic, "partition", "offset"
FROM ranked WHERE rank <= 10
