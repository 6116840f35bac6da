SELECT symbol, count(*) AS tick_count, CAST(sum(volume) AS BIGINT) AS volume,
       arg_min(price, (arrival_ts, seq)) FILTER (WHERE price IS NOT NULL) AS first_price,
       arg_max(price, (arrival_ts, seq)) FILTER (WHERE price IS NOT NULL) AS last_price,
       min(price) AS min_price, max(price) AS max_price,
       min(arrival_ts) AS first_arrival, max(arrival_ts) AS last_arrival
FROM tick_files WHERE symbol IS NOT NULL
GROUP BY symbol
