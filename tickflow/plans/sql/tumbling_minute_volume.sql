SELECT symbol, to_timestamp(CAST(floor(epoch_us(arrival_ts) / 60000000) AS BIGINT) * 60) AS minute_start,
       count(*) AS tick_count, CAST(sum(volume) AS BIGINT) AS volume_sum
FROM tick_files WHERE symbol IS NOT NULL
GROUP BY ALL
