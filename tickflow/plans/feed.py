"""Jobs over raw topic records: decoding, quarantine, de-duplication and feed health."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickflow.functions.time import epoch_second, second_start
from tickflow.operators.cumulative import prefix_sum
from tickflow.operators.decode import (
    bad_messages,
    compact,
    dedupe_records,
    drop_repeated,
    good_ticks,
    message_quality,
    validate_messages,
    with_decoded,
    with_object_fields,
)
from tickflow.schema import DECODED_COLUMNS, MESSAGE_KEY
from tickflow.sources import tables
from tickflow.sources.storage import cut_lineage, run_dir, write_missing


def decode_tick_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed ticks of every good raw message, one row per (topic, partition, offset)."""
    return good_ticks(tables.tick_messages(spark, tables_dir))


def validate_tick_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per topic: raw rows, distinct messages, good and bad messages, distinct message texts."""
    return validate_messages(tables.tick_messages(spark, tables_dir))


def dedupe_resent_ticks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One tick per distinct seven-field record: the earliest to arrive, then by position."""
    ticks = good_ticks(tables.tick_messages(spark, tables_dir))
    return dedupe_records(ticks, ["arrival_ts", "topic", "partition", "offset"]).select(
        *DECODED_COLUMNS
    )


def message_count_per_second(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages and good ticks per topic and second of arrival."""
    quality = message_quality(tables.tick_messages(spark, tables_dir))
    return quality.groupBy("topic", second_start(F.col("arrival_ts")).alias("second_start")).agg(
        F.count(F.lit(1)).alias("message_count"), F.count_if("good").alias("good_count")
    )


def running_message_count(
    spark: SparkSession, tables_dir: str, block_seconds: int = 3600
) -> DataFrame:
    """After each one-second batch of arrival, the number of messages received so far.

    The running count is a two-level prefix sum: per-second counts are summed
    within blocks of ``block_seconds`` (a window bounded by the block size),
    and each block is shifted by the total of the blocks before it (a table
    with one row per block).
    """
    messages = drop_repeated(
        tables.tick_messages(spark, tables_dir).select("topic", "partition", "offset", "arrival_ts")
    )
    per_second = messages.groupBy(epoch_second(F.col("arrival_ts")).alias("_sec")).agg(
        F.count(F.lit(1)).alias("_n")
    )
    running = prefix_sum(per_second, "_sec", "_n", block_seconds)
    return running.select(
        F.timestamp_seconds(F.col("_sec") + F.lit(1)).alias("batch_end"),
        F.col("_running").alias("message_count"),
    )


def with_high_water(messages: DataFrame, block_offsets: int = 100_000) -> DataFrame:
    """Add ``_mark``: the latest arrival among smaller offsets of the message's partition.

    The running maximum is computed in two levels: within blocks of
    ``block_offsets`` consecutive offsets, then carried across blocks, so no
    task has to hold a whole partition of the topic.
    """
    keyed = messages.withColumn("_block", F.floor(F.col("offset") / F.lit(block_offsets)).cast("long"))
    part = ["topic", "partition"]
    within = (
        Window.partitionBy(*part, "_block")
        .orderBy("offset")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    block_max = keyed.groupBy(*part, "_block").agg(F.max("arrival_ts").alias("_block_max"))
    earlier_blocks = (
        Window.partitionBy(*part).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    )
    carried = block_max.select(
        *part, "_block", F.max("_block_max").over(earlier_blocks).alias("_carried")
    )
    return (
        keyed.withColumn("_within", F.max("arrival_ts").over(within))
        .join(carried, [*part, "_block"])
        .withColumn("_mark", F.greatest("_within", "_carried"))
    )


def out_of_order_messages(
    spark: SparkSession, tables_dir: str, block_offsets: int = 100_000
) -> DataFrame:
    """Messages that arrived earlier than a message before them in the same partition."""
    messages = drop_repeated(
        tables.tick_messages(spark, tables_dir).select("topic", "partition", "offset", "arrival_ts")
    )
    late = with_high_water(messages, block_offsets).where(F.col("arrival_ts") < F.col("_mark"))
    return late.select(
        "topic",
        "partition",
        "offset",
        "arrival_ts",
        (F.unix_micros("_mark") - F.unix_micros("arrival_ts")).alias("lateness_us"),
    )


def producer_fault_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages, bad ones, resends and late ones per producer named in the headers.

    A message's producer is the last one its headers name, null if none. Late
    messages arrived before an earlier one of their partition, whoever sent it.
    Returns producer, message_count, bad_count, resend_count and late_count.
    """
    named = F.filter("headers", lambda h: h["key"] == "producer")
    resent = F.exists("headers", lambda h: (h["key"] == "retry") & (h["value"] == "1"))
    messages = tables.tick_messages(spark, tables_dir).select(
        *MESSAGE_KEY, "arrival_ts", "value",
        F.try_element_at(named, F.lit(-1))["value"].alias("producer"),
        F.coalesce(resent, F.lit(False)).alias("resent"),
    )
    # Judged before copies are removed, so flags are shuffled instead of texts.
    judged = with_decoded(messages).select(
        *MESSAGE_KEY, "arrival_ts", "producer", "resent", F.col("reason").isNotNull().alias("bad")
    )
    marked = with_high_water(drop_repeated(judged, messages))
    return marked.groupBy("producer").agg(
        F.count(F.lit(1)).alias("message_count"),
        F.count_if("bad").alias("bad_count"),
        F.count_if("resent").alias("resend_count"),
        F.count_if(F.col("arrival_ts") < F.col("_mark")).alias("late_count"),
    )


def quarantine_bad_messages(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Set aside every message that is not a good tick, with its position and a reason.

    The rows are written as a Parquet quarantine table (under ``output_dir``,
    which must not exist yet; by default a fresh folder in the shared
    checkpoint folder) and read back.
    """
    bad = bad_messages(tables.tick_messages(spark, tables_dir))
    output_dir = output_dir or run_dir(spark, "quarantine")
    bad.write.mode("errorifexists").parquet(output_dir)
    return spark.read.parquet(output_dir)


def drop_repeated_messages(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Raw records with landing copies removed: one row per (topic, partition, offset).

    The result is written as a Parquet table (under ``output_dir``, which
    must not exist yet; by default a fresh folder in the shared checkpoint
    folder) and read back.
    """
    unique = drop_repeated(tables.tick_messages(spark, tables_dir))
    output_dir = output_dir or run_dir(spark, "unique-messages")
    unique.write.mode("errorifexists").parquet(output_dir)
    return spark.read.parquet(output_dir)


def with_arrival_partitions(ticks: DataFrame) -> DataFrame:
    """Add arrival_date and arrival_hour, the UTC date and hour (0-23) of arrival_ts."""
    seconds = epoch_second(F.col("arrival_ts"))
    return ticks.withColumn(
        "arrival_date", F.date_from_unix_date(F.floor(seconds / F.lit(86_400)).cast("int"))
    ).withColumn("arrival_hour", F.pmod(F.floor(seconds / F.lit(3_600)), F.lit(24)).cast("int"))


def land_typed_ticks(
    spark: SparkSession,
    tables_dir: str,
    output_dir: str | None = None,
    files_per_hour: int = 8,
    rows_per_file: int = 500_000,
) -> DataFrame:
    """Land good ticks as a typed table partitioned by arrival date and hour, bad ones in quarantine.

    Rows are hash-partitioned on (arrival_date, arrival_hour, a salt of the
    message position): landing copies of a message meet in one task, where
    they are removed, and every hour is written as about ``files_per_hour``
    files by as many tasks, or more where they would hold over ``rows_per_file``
    rows, so no hour is squeezed through a few tasks.

    Only messages that are not landed yet are written, so a rerun on the same
    input adds nothing, one after a failure completes what is there, and
    records that came since are added. Copies of a message share their arrival
    time, so only the hours at hand are read back. No file is removed.
    """
    output_dir = output_dir or run_dir(spark, "landed-ticks")
    messages = tables.tick_messages(spark, tables_dir).select(*MESSAGE_KEY, "arrival_ts", "value")
    hour = ("arrival_date", "arrival_hour")
    rows = F.count(F.lit(1))
    # One small row per hour of arrival.
    hours = cut_lineage(with_arrival_partitions(messages.select("arrival_ts")).groupBy(*hour).agg(
        F.greatest(F.lit(files_per_hour), F.ceil(rows / F.lit(rows_per_file))).alias("_files"), rows.alias("_rows")
    ))
    tasks = 2 * (hours.agg(F.sum("_rows")).first()[0] or 0) // rows_per_file
    salt = F.pmod(F.xxhash64(*[F.col(c) for c in MESSAGE_KEY]), F.col("_files"))
    decoded = with_arrival_partitions(compact(with_decoded(messages))).join(F.broadcast(hours), list(hour))
    decoded = decoded.withColumn("_salt", salt).drop("_files", "_rows")
    enough = tasks <= int(spark.conf.get("spark.sql.shuffle.partitions"))
    spread = decoded.repartition(*([] if enough else [tasks]), *hour, "_salt").persist()
    good = spread.where(F.col("reason").isNull()).select(*DECODED_COLUMNS, *hour, "_salt").distinct()
    bad = spread.where(F.col("reason").isNotNull()).select(
        *MESSAGE_KEY, "arrival_ts", "value", "reason", *hour, "_salt"
    ).distinct()
    try:
        for rows, name in ((good, "ticks"), (bad, "quarantine")):
            write_missing(rows.drop("_salt"), f"{output_dir}/{name}", [*hour, *MESSAGE_KEY], hour)
    finally:
        spread.unpersist()
    return spark.read.parquet(f"{output_dir}/ticks").select(*DECODED_COLUMNS, *hour)


def late_message_share_by_partition(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per topic partition: messages, how many arrived behind the partition's high-water mark,
    their share and the worst lateness, to choose watermark delays."""
    messages = drop_repeated(
        tables.tick_messages(spark, tables_dir).select("topic", "partition", "offset", "arrival_ts")
    )
    counts = messages.groupBy("topic", "partition").agg(F.count(F.lit(1)).alias("message_count"))
    late = out_of_order_messages(spark, tables_dir).groupBy("topic", "partition").agg(
        F.count(F.lit(1)).alias("late_count"), F.max("lateness_us").alias("max_lateness_us")
    )
    joined = counts.join(late, ["topic", "partition"], "left")
    return joined.select(
        "topic",
        "partition",
        "message_count",
        F.coalesce("late_count", F.lit(0)).cast("long").alias("late_count"),
        (F.coalesce("late_count", F.lit(0)) / F.col("message_count")).alias("late_share"),
        "max_lateness_us",
    )


def profile_message_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which fields and value types producers send on each topic, and since when, to catch changes of format.

    Returns topic, field_name, value_type, message_count, first_arrival_ts and
    last_arrival_ts. Only messages that are one complete JSON object have fields.
    Nearly all messages have the same few sets of fields, so these are counted
    first and taken apart after.
    """
    raw = tables.tick_messages(spark, tables_dir).select(*MESSAGE_KEY, "arrival_ts", "value")
    messages = with_object_fields(raw).distinct()
    first, last = F.min("arrival_ts").alias("first_arrival_ts"), F.max("arrival_ts").alias("last_arrival_ts")
    kinds = messages.groupBy("topic", "fields").agg(F.count(F.lit(1)).alias("message_count"), first, last)
    single = kinds.select("*", F.inline_outer("fields")).where("field_name IS NOT NULL")
    return single.groupBy("topic", "field_name", "value_type").agg(
        F.sum("message_count").alias("message_count"), F.min("first_arrival_ts").alias("first_arrival_ts"),
        F.max("last_arrival_ts").alias("last_arrival_ts"),
    )
