WITH t AS (
  SELECT symbol, volume, CAST(floor(epoch_us(arrival_ts) / 1000000) AS BIGINT) AS s
  FROM tick_files WHERE symbol IS NOT NULL AND volume IS NOT NULL AND arrival_ts IS NOT NULL
),
sums AS (
  SELECT symbol, e, CAST(sum(volume) AS BIGINT) AS volume_30s
  FROM (SELECT symbol, volume, unnest(range(s + 1, s + 31)) AS e FROM t)
  GROUP BY symbol, e
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY e ORDER BY volume_30s DESC, symbol COLLATE "C" ASC) AS rank
  FROM sums
)
SELECT to_timestamp(e) AS window_end, CAST(rank AS INTEGER) AS rank, symbol, volume_30s
FROM ranked WHERE rank <= 10
