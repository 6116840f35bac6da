WITH /*good_ticks*/,
totals AS (SELECT name, CAST(sum(volume) AS BIGINT) AS total_volume FROM good GROUP BY name)
SELECT name, total_volume,
       CAST(row_number() OVER (ORDER BY total_volume DESC, name COLLATE "C" ASC) AS INTEGER) AS rank
FROM totals
