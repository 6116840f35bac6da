WITH /*good_ticks*/,
panes AS (
  SELECT name, CAST(floor(epoch_us(arrival_ts) / 1000000) AS BIGINT) AS s, sum(volume) AS v
  FROM good GROUP BY ALL
),
bounds AS (SELECT min(s) AS lo, max(s) AS hi FROM panes),
seconds AS (SELECT unnest(range(lo, hi + 1)) AS s FROM bounds),
first_seen AS (SELECT name, min(s) AS first_s FROM panes GROUP BY name),
grid AS (
  SELECT seconds.s, first_seen.name FROM seconds JOIN first_seen ON first_seen.first_s <= seconds.s
),
totals AS (
  SELECT grid.s, grid.name,
         (SELECT sum(v) FROM panes p WHERE p.name = grid.name AND p.s <= grid.s) AS total_volume
  FROM grid
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY s ORDER BY total_volume DESC, name COLLATE "C") AS rank FROM totals
)
SELECT to_timestamp(s + 1) AS batch_end, CAST(rank AS INTEGER) AS rank, name, CAST(total_volume AS BIGINT) AS total_volume
FROM ranked WHERE rank <= 10
