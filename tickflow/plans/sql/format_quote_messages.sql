SELECT seq, symbol || ':' || CAST(price AS VARCHAR) AS quote
FROM tick_files WHERE symbol IS NOT NULL AND price IS NOT NULL
