WITH /*good_ticks*/,
m AS (SELECT DISTINCT topic, "partition", "offset", arrival_ts, headers FROM tick_messages),
told AS (
  SELECT m.*, list_filter(headers, lambda h: h.key = 'producer')[-1].value AS producer,
         coalesce(len(list_filter(headers, lambda h: h.key = 'retry' AND h.value = '1')) > 0, false) AS resent,
         coalesce(arrival_ts < max(arrival_ts) OVER (
           PARTITION BY topic, "partition" ORDER BY "offset" ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), false) AS late
  FROM m
)
SELECT producer, count(*) AS message_count, count(*) FILTER (WHERE NOT good) AS bad_count,
       count(*) FILTER (WHERE resent) AS resend_count, count(*) FILTER (WHERE late) AS late_count
FROM told JOIN (SELECT topic, "partition", "offset", good FROM checked) c USING (topic, "partition", "offset")
GROUP BY producer
