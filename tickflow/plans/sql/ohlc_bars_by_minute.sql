SELECT symbol, to_timestamp(CAST(floor(epoch_us(arrival_ts) / 60000000) AS BIGINT) * 60) AS minute_start,
       arg_min(price, (arrival_ts, seq)) AS open, max(price) AS high, min(price) AS low,
       arg_max(price, (arrival_ts, seq)) AS close,
       CAST(sum(volume) AS BIGINT) AS volume, count(*) AS tick_count
FROM tick_files
WHERE symbol IS NOT NULL AND price IS NOT NULL AND volume IS NOT NULL
GROUP BY ALL
