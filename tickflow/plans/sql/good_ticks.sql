messages AS (
  SELECT DISTINCT topic, "partition", "offset", arrival_ts, value FROM tick_messages
),
parsed AS (
  SELECT *, CASE WHEN value IS NOT NULL AND json_valid(value) THEN CAST(value AS JSON) END AS j
  FROM messages
),
checked AS (
  SELECT *, coalesce(
    j IS NOT NULL AND json_type(j) = 'OBJECT'
    AND json_type(j, '$.symbol') = 'VARCHAR'
    AND json_type(j, '$.name') = 'VARCHAR'
    AND json_type(j, '$.currency') = 'VARCHAR'
    AND json_type(j, '$.stockExchange') = 'VARCHAR'
    AND json_type(j, '$.price') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
    AND (json_type(j, '$.volume') = 'BIGINT'
         OR (json_type(j, '$.volume') = 'UBIGINT' AND TRY_CAST(j->>'$.volume' AS BIGINT) IS NOT NULL))
    AND json_type(j, '$.last_trade_time') = 'VARCHAR'
    AND regexp_full_match(j->>'$.last_trade_time', '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
    AND try_strptime(j->>'$.last_trade_time', '%Y-%m-%d %H:%M:%S') IS NOT NULL, false) AS good
  FROM parsed
),
good AS (
  SELECT topic, "partition", "offset", arrival_ts,
    j->>'$.symbol' AS symbol,
    j->>'$.name' AS name,
    j->>'$.currency' AS currency,
    j->>'$.stockExchange' AS stockExchange,
    CAST(j->>'$.price' AS FLOAT) AS price,
    CAST(j->>'$.volume' AS BIGINT) AS volume,
    timezone('UTC', CAST(strptime(j->>'$.last_trade_time', '%Y-%m-%d %H:%M:%S') AS TIMESTAMP)) AS last_trade_time
  FROM checked WHERE good
)
