WITH messages AS (
  SELECT DISTINCT topic, "partition", "offset", arrival_ts, value FROM tick_messages
),
objects AS (
  SELECT *, CASE WHEN json_valid(value) AND json_type(value) = 'OBJECT' THEN value ELSE '{}' END AS fields FROM messages
),
found AS (
  SELECT DISTINCT topic, "partition", "offset", arrival_ts, f.key AS field_name,
         CASE f.type WHEN 'VARCHAR' THEN 'string' WHEN 'DOUBLE' THEN 'decimal' WHEN 'UBIGINT' THEN 'integer'
                     WHEN 'BIGINT' THEN 'integer' ELSE lower(f.type) END AS value_type
  FROM objects, json_each(objects.fields) f
)
SELECT topic, field_name, value_type, count(*) AS message_count,
       min(arrival_ts) AS first_arrival_ts, max(arrival_ts) AS last_arrival_ts
FROM found GROUP BY topic, field_name, value_type
