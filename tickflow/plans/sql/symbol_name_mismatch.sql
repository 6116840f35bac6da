SELECT t.seq, t.symbol, t.name, l.name AS listed_name,
       CASE WHEN l.symbol IS NULL THEN 'unlisted' ELSE 'name_mismatch' END AS issue
FROM tick_files t LEFT JOIN listings l ON t.symbol = l.symbol
WHERE t.symbol IS NOT NULL
  AND (l.symbol IS NULL OR t.name IS NULL OR t.name <> l.name)
