WITH /*good_ticks*/
SELECT topic, to_timestamp(CAST(floor(epoch_us(arrival_ts) / 1000000) AS BIGINT)) AS second_start,
       count(*) AS message_count, count(*) FILTER (WHERE good) AS good_count
FROM checked GROUP BY ALL
