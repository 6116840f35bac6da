"""Schemas and constants of the tick feed."""

from pyspark.sql import types as T

# The seven fields of a tick, in wire order.
TICK_FIELDS = ("symbol", "name", "currency", "stockExchange", "price", "volume", "last_trade_time")
STRING_FIELDS = ("symbol", "name", "currency", "stockExchange")

# Names a raw message by its position in the feed.
MESSAGE_KEY = ("topic", "partition", "offset")

# Wire format of last_trade_time (UTC, whole seconds).
WIRE_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"

TICK_SCHEMA = T.StructType([
    T.StructField("symbol", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("currency", T.StringType()),
    T.StructField("stockExchange", T.StringType()),
    T.StructField("price", T.FloatType()),
    T.StructField("volume", T.LongType()),
    T.StructField("last_trade_time", T.TimestampType()),
])

HEADER_TYPE = T.ArrayType(T.StructType([
    T.StructField("key", T.StringType()),
    T.StructField("value", T.StringType()),
]))

# A raw topic record as the feed lands it.
MESSAGE_SCHEMA = T.StructType([
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("arrival_ts", T.TimestampType()),
    T.StructField("msg_key", T.StringType()),
    T.StructField("value", T.StringType()),
    T.StructField("headers", HEADER_TYPE),
])

# A typed tick landed from files.
TICK_FILE_SCHEMA = T.StructType(
    [T.StructField("seq", T.LongType()), T.StructField("arrival_ts", T.TimestampType())]
    + list(TICK_SCHEMA.fields)
    + [T.StructField("source_file", T.StringType())]
)

# A decoded tick keeps its message position and arrival time.
DECODED_COLUMNS = ("topic", "partition", "offset", "arrival_ts") + TICK_FIELDS
