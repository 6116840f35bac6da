"""Relaying what a consumer group has not read yet, in runs that follow each other.

Every run starts from the commits that the run before wrote, publishes quotes,
sets bad messages aside and commits last. If it stops in between, the next run
repeats it with the same range of offsets: on a folder, only missing quotes are
written; on a Kafka topic, quotes of the broken run may come twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickflow.functions.text import quote_text
from tickflow.operators.decode import drop_repeated, with_decoded
from tickflow.operators.offsets import last_commits, partition_ends, subscribed_topics
from tickflow.operators.sizing import broadcast_if_small
from tickflow.schema import MESSAGE_KEY
from tickflow.sinks.messages import KafkaTopic, publish
from tickflow.sinks.run_log import RunLog
from tickflow.sources import tables
from tickflow.sources.storage import run_dir, write_missing

PARTITION = ["topic", "partition"]


def commits_so_far(log: RunLog, stored: DataFrame) -> DataFrame:
    """Per partition, the group's last commit: that of its latest run, else the one ``stored`` before the first."""
    reports = log.reports()
    if reports is None:
        return stored
    latest = reports.groupBy(*PARTITION).agg(F.max_by("committed_offset", "run").alias("_latest"))
    return stored.join(latest, PARTITION, "left").select(
        *PARTITION, F.coalesce("_latest", "committed_offset").alias("committed_offset")
    )


def relay_unread(
    messages: DataFrame, stored: DataFrame, log: RunLog, target: str | KafkaTopic, quarantine: str, share: float = 1.0
) -> None:
    """One run: relay the next ``share`` of each partition's unread offsets, then commit.

    ``stored`` has topic, partition and committed_offset for the partitions to read.
    """

    def plan() -> DataFrame:
        starts = commits_so_far(log, stored).join(partition_ends(messages), PARTITION, "left")
        unread = F.greatest(F.coalesce(F.col("end_offset") - F.col("committed_offset"), F.lit(0)), F.lit(0))
        return starts.select(
            *PARTITION, F.col("committed_offset").alias("start_offset"),
            (F.col("committed_offset") + F.ceil(unread * F.lit(share))).cast("long").alias("until_offset"),
        )

    run, ranges = log.begin(plan)
    # Plain bounds reach the scan; the join then holds each partition to its own.
    low, high = ranges.agg(F.min("start_offset"), F.max("until_offset")).first()
    near = messages.where((F.col("offset") >= low) & (F.col("offset") < high))
    read = near.join(broadcast_if_small(ranges), PARTITION).where(
        (F.col("offset") >= F.col("start_offset")) & (F.col("offset") < F.col("until_offset"))
    )
    # Decoded once for quotes, bad messages and counts.
    judged = with_decoded(drop_repeated(read.select(*MESSAGE_KEY, "arrival_ts", "value"), near)).persist()
    try:
        good = judged.where("reason IS NULL")
        quotes = good.select(*MESSAGE_KEY, F.lit(None).cast("string").alias("msg_key"), quote_text(F.col("symbol"), F.col("price")).alias("value"))
        if isinstance(target, KafkaTopic):
            publish(quotes, target)
        else:
            write_missing(quotes, f"{target}/run={run}", list(MESSAGE_KEY))
        bad = judged.where("reason IS NOT NULL").select(*MESSAGE_KEY, "arrival_ts", "value", "reason")
        write_missing(bad, f"{quarantine}/run={run}", list(MESSAGE_KEY))
        counts = judged.groupBy(*PARTITION).agg(
            (F.max("offset") + 1).alias("_next"), F.count("*").alias("_messages"), F.count_if(F.col("reason").isNull()).alias("_quotes")
        )
        log.finish(run, ranges.join(counts, PARTITION, "left").select(
            *PARTITION, "start_offset", F.coalesce("_next", "start_offset").alias("committed_offset"),
            F.coalesce("_messages", F.lit(0)).alias("message_count"), F.coalesce("_quotes", F.lit(0)).alias("quote_count"),
        ))
    finally:
        judged.unpersist()


def relay_backlog_for_group(
    spark: SparkSession,
    tables_dir: str,
    group_id: str = "quote-relay",
    topics: str = "mkt.ticks.v1",
    runs: int = 3,
    workdir: str | None = None,
    target: str | KafkaTopic | None = None,
) -> DataFrame:
    """Relay a group's unread ticks as quotes in ``runs`` runs, until nothing is unread.

    Quotes go to ``target`` (by default ``workdir/quotes``), bad messages to
    ``workdir/quarantine`` and commits to ``workdir/runs``; called again with the
    same ``workdir``, it relays what came since. Returns per partition in which
    the group has committed: start_offset before the first run,
    committed_offset after the last, message_count and quote_count.
    Partitions without a commit start at their end and are left out.
    """
    workdir = workdir or run_dir(spark, f"backlog-{group_id}")
    names = subscribed_topics(topics)
    offsets = tables.group_offsets(spark, tables_dir).where((F.col("group_id") == group_id) & F.col("topic").isin(*names))
    stored = last_commits(offsets).drop("group_id")
    log = RunLog(spark, f"{workdir}/runs")
    if not stored.isEmpty():
        messages = tables.tick_messages(spark, tables_dir).where(F.col("topic").isin(*names))
        for left in range(runs, 0, -1):
            relay_unread(messages, stored, log, target or f"{workdir}/quotes", f"{workdir}/quarantine", 1 / left)
    reports = log.reports()
    if reports is None:
        zero = F.lit(0).cast("long")
        return stored.select(
            *PARTITION, F.col("committed_offset").alias("start_offset"), "committed_offset",
            zero.alias("message_count"), zero.alias("quote_count"),
        )
    return reports.groupBy(*PARTITION).agg(
        F.min_by("start_offset", "run").alias("start_offset"),
        F.max_by("committed_offset", "run").alias("committed_offset"),
        F.sum("message_count").alias("message_count"),
        F.sum("quote_count").alias("quote_count"),
    )
