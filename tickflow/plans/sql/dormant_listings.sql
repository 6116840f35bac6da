SELECT l.symbol, l.name, l.currency, l.stockExchange, l.sector, l.listed_on
FROM listings l
WHERE NOT EXISTS (SELECT 1 FROM tick_files t WHERE t.symbol = l.symbol)
