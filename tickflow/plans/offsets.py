"""Consumer-group jobs: lag, resuming from committed offsets, committing progress."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickflow.operators.decode import drop_repeated
from tickflow.operators.offsets import (
    consumer_lag,
    last_commits,
    partition_ends,
    new_commits,
    resume_points,
    subscribed_topics,
)
from tickflow.operators.sizing import broadcast_if_small
from tickflow.sources import tables
from tickflow.sources.storage import run_dir

RESUMED_COLUMNS = ("topic", "partition", "offset", "arrival_ts", "msg_key", "value")


def consumer_lag_by_partition(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per consumer group and partition: last committed offset, partition end and unread messages."""
    return consumer_lag(tables.tick_messages(spark, tables_dir), tables.group_offsets(spark, tables_dir))


def resume_from_committed_offsets(
    spark: SparkSession,
    tables_dir: str,
    group_id: str = "quote-relay",
    topics: str = "mkt.ticks.v1",
) -> DataFrame:
    """The messages a restarted consumer group reads: from its last commit in each partition on.

    Partitions without a commit start at their end, as a consumer whose
    reset policy is ``latest`` does. The resume-point table has one row per
    partition and is broadcast within its checked size.
    """
    names = subscribed_topics(topics)
    messages = tables.tick_messages(spark, tables_dir).where(F.col("topic").isin(*names))
    starts = resume_points(messages, tables.group_offsets(spark, tables_dir), group_id, names)
    read = messages.join(broadcast_if_small(starts), ["topic", "partition"]).where(
        F.col("offset") >= F.col("start_offset")
    )
    return drop_repeated(read.select(*RESUMED_COLUMNS), messages)


def commit_group_offsets(
    spark: SparkSession,
    tables_dir: str,
    group_id: str = "quote-relay",
    topics: str = "mkt.ticks.v1",
    workdir: str | None = None,
) -> DataFrame:
    """Process a resumed read, then record the group's new commits in its offset log.

    The batch's output is written first (under ``workdir``, which must be a
    fresh folder); only then are the commits (one past the last offset read
    per partition, else the previous commit) appended to the log under
    ``workdir``, so a crash in between re-reads the batch instead of
    skipping it.
    """
    workdir = workdir or run_dir(spark, f"commit-{group_id}")
    names = subscribed_topics(topics)
    batch = resume_from_committed_offsets(spark, tables_dir, group_id, topics)
    batch.write.mode("errorifexists").parquet(f"{workdir}/batch")
    written = spark.read.parquet(f"{workdir}/batch")
    commits = new_commits(written, tables.group_offsets(spark, tables_dir), group_id, names)
    log = commits.select(
        "group_id",
        "topic",
        "partition",
        "committed_offset",
        F.lit("committed after batch").alias("metadata"),
        F.current_timestamp().alias("committed_at"),
    )
    log.write.mode("append").parquet(f"{workdir}/group_offsets")
    return spark.read.parquet(f"{workdir}/group_offsets").select(
        "group_id", "topic", "partition", "committed_offset"
    )


def kafka_starting_offsets(
    spark: SparkSession, tables_dir: str, group_id: str, topics: str
) -> dict[str, dict[str, int]]:
    """Kafka ``startingOffsets`` for a group: its last commit per partition, -1 (the end) elsewhere.

    Spark's Kafka source needs every partition once specific offsets are
    given, so partitions known from the landed records without a commit get
    -1. One entry per partition, so the result is bounded by the partition
    count.
    """
    names = subscribed_topics(topics)
    known = partition_ends(tables.tick_messages(spark, tables_dir).where(F.col("topic").isin(*names)))
    offsets = tables.group_offsets(spark, tables_dir).where(
        (F.col("group_id") == F.lit(group_id)) & F.col("topic").isin(*names)
    )
    commits = last_commits(offsets).drop("group_id")
    starts = known.select("topic", "partition").join(commits, ["topic", "partition"], "full")
    result: dict[str, dict[str, int]] = {topic: {} for topic in names}
    for row in starts.collect():
        offset = row["committed_offset"]
        result[row["topic"]][str(row["partition"])] = -1 if offset is None else int(offset)
    return result
