WITH t AS (
  SELECT name, CAST(floor(epoch_us(arrival_ts) / 1000000) AS BIGINT) AS s
  FROM tick_files WHERE name IS NOT NULL AND arrival_ts IS NOT NULL
),
w AS (SELECT name, unnest(range(s + 1, s + 6)) AS e FROM t)
SELECT name, to_timestamp(e) AS window_end, count(*) AS tick_count
FROM w GROUP BY name, e
