WITH /*good_ticks*/,
t AS (SELECT name, CAST(floor(epoch_us(arrival_ts) / 1000000) AS BIGINT) AS s FROM good),
bounds AS (SELECT min(s) FILTER (WHERE name = 'Apple') + 1 AS lo, max(s) + 5 AS hi FROM t),
ends AS (SELECT unnest(range(lo, hi + 1)) AS e FROM bounds WHERE lo IS NOT NULL),
hits AS (
  SELECT e, count(*) AS n
  FROM (SELECT unnest(range(s + 1, s + 6)) AS e FROM t WHERE name = 'Apple')
  GROUP BY e
)
SELECT to_timestamp(ends.e) AS window_end, coalesce(hits.n, 0) AS tick_count
FROM ends LEFT JOIN hits ON ends.e = hits.e
