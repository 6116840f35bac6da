WITH t AS (
  SELECT symbol, volume, price, CAST(floor(epoch_us(arrival_ts) / 1000000) AS BIGINT) AS s
  FROM tick_files
  WHERE symbol IS NOT NULL AND volume IS NOT NULL AND price IS NOT NULL AND arrival_ts IS NOT NULL
),
w AS (SELECT symbol, volume, price, unnest(range(s + 1, s + 31)) AS e FROM t)
SELECT symbol, to_timestamp(e) AS window_end, CAST(sum(volume) AS BIGINT) AS volume_30s,
       sum(CAST(price AS DOUBLE) * CAST(volume AS DOUBLE)) / CAST(sum(volume) AS DOUBLE) AS vwap
FROM w GROUP BY symbol, e
