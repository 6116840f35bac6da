WITH t AS (
  SELECT seq, symbol, name, volume, CAST(floor(epoch_us(arrival_ts) / 1000000) AS BIGINT) AS s
  FROM tick_files WHERE symbol IS NOT NULL AND volume IS NOT NULL AND arrival_ts IS NOT NULL
),
long_w AS (
  SELECT symbol, e, sum(volume) AS v
  FROM (SELECT symbol, volume, unnest(range(s + 1, s + 31)) AS e FROM t)
  GROUP BY symbol, e
),
short_w AS (SELECT seq, symbol, name, unnest(range(s + 1, s + 6)) AS e FROM t)
SELECT to_timestamp(short_w.e) AS window_end, seq, short_w.symbol, name, CAST(v AS BIGINT) AS volume_30s
FROM short_w JOIN long_w ON short_w.symbol = long_w.symbol AND short_w.e = long_w.e
