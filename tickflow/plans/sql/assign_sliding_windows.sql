WITH t AS (
  SELECT seq, CAST(floor(epoch_us(arrival_ts) / 1000000) AS BIGINT) AS s
  FROM tick_files WHERE arrival_ts IS NOT NULL
),
w AS (SELECT seq, unnest(range(s + 1, s + 6)) AS e FROM t)
SELECT seq, to_timestamp(e - 5) AS window_start, to_timestamp(e) AS window_end FROM w
