WITH /*good_ticks*/,
totals AS (SELECT name, sum(CAST(volume AS HUGEINT)) AS s FROM good GROUP BY name)
SELECT name, CAST(((s + 2147483648) % 4294967296 + 4294967296) % 4294967296 - 2147483648 AS INTEGER) AS total_volume
FROM totals
