WITH t AS (
  SELECT symbol, volume, CAST(floor(epoch_us(last_trade_time) / 1000000) AS BIGINT) AS s
  FROM tick_files WHERE symbol IS NOT NULL AND volume IS NOT NULL AND last_trade_time IS NOT NULL
),
w AS (SELECT symbol, volume, unnest(range(s + 1, s + 31)) AS e FROM t)
SELECT symbol, to_timestamp(e) AS window_end, CAST(sum(volume) AS BIGINT) AS volume_30s
FROM w GROUP BY symbol, e
