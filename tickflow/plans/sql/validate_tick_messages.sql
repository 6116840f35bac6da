WITH /*good_ticks*/,
raw AS (SELECT topic, count(*) AS row_count FROM tick_messages GROUP BY topic),
per_topic AS (
  SELECT topic, count(*) AS message_count, count(*) FILTER (WHERE good) AS good_count,
         count(*) FILTER (WHERE NOT good) AS bad_count, count(DISTINCT value) AS distinct_values
  FROM checked GROUP BY topic
)
SELECT raw.topic, row_count, message_count, good_count, bad_count, distinct_values
FROM raw JOIN per_topic ON raw.topic = per_topic.topic
