SELECT symbol, to_timestamp(CAST(floor(epoch_us(arrival_ts) / 60000000) AS BIGINT) * 60) AS minute_start,
       max(price) AS high, min(price) AS low,
       sum(CAST(price AS DOUBLE) * CAST(volume AS DOUBLE)) / CAST(sum(volume) AS DOUBLE) AS vwap,
       (CAST(max(price) AS DOUBLE) - CAST(min(price) AS DOUBLE))
         / (sum(CAST(price AS DOUBLE) * CAST(volume AS DOUBLE)) / CAST(sum(volume) AS DOUBLE)) AS spread_ratio
FROM tick_files
WHERE symbol IS NOT NULL AND price IS NOT NULL AND volume IS NOT NULL
GROUP BY ALL
