SELECT symbol, arg_min(seq, (arrival_ts, seq)) AS seq, min(arrival_ts) AS arrival_ts,
       arg_min(price, (arrival_ts, seq)) AS price,
       CAST(arg_min(price, (arrival_ts, seq)) AS VARCHAR) AS price_text
FROM tick_files WHERE symbol IS NOT NULL AND price IS NOT NULL
GROUP BY symbol
