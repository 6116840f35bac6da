"""Consumer-group offsets: last commits, partition ends, resume points and new commits.

Offset tables have one row per (group, topic, partition) at most, so they
are bounded by the number of partitions, not by the data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def subscribed_topics(topics: str) -> list[str]:
    """A comma-separated topic list with repeated names counted once, in order."""
    names: list[str] = []
    for name in (t.strip() for t in topics.split(",")):
        if name and name not in names:
            names.append(name)
    return names


def last_commits(offsets: DataFrame) -> DataFrame:
    """Each group's last commit per partition: latest committed_at, ties to the greater offset."""
    latest = offsets.groupBy("group_id", "topic", "partition").agg(
        F.max(F.struct("committed_at", "committed_offset")).alias("_c")
    )
    return latest.select(
        "group_id", "topic", "partition", F.col("_c.committed_offset").alias("committed_offset")
    )


def partition_ends(messages: DataFrame) -> DataFrame:
    """The end of every partition: its greatest offset plus one."""
    return messages.groupBy("topic", "partition").agg(
        (F.max("offset") + F.lit(1)).alias("end_offset")
    )


def consumer_lag(messages: DataFrame, offsets: DataFrame) -> DataFrame:
    """Per group, per partition of every topic the group commits on: last commit, end and lag."""
    ends = partition_ends(messages)
    groups = offsets.select("group_id", "topic").distinct()
    per_partition = groups.join(ends, "topic")
    joined = per_partition.join(last_commits(offsets), ["group_id", "topic", "partition"], "left")
    return joined.select(
        "group_id",
        "topic",
        "partition",
        "committed_offset",
        "end_offset",
        (F.col("end_offset") - F.col("committed_offset")).alias("lag"),
    )


def resume_points(messages: DataFrame, offsets: DataFrame, group_id: str, topics: list[str]) -> DataFrame:
    """Where the group resumes in each partition of its topics: its last commit, else the end."""
    ends = partition_ends(messages.where(F.col("topic").isin(*topics)))
    commits = last_commits(
        offsets.where((F.col("group_id") == F.lit(group_id)) & F.col("topic").isin(*topics))
    ).drop("group_id")
    return ends.join(commits, ["topic", "partition"], "left").select(
        "topic", "partition", F.coalesce("committed_offset", "end_offset").alias("start_offset")
    )


def new_commits(
    read: DataFrame, offsets: DataFrame, group_id: str, topics: list[str]
) -> DataFrame:
    """Commits after processing ``read``: one past the last offset read, else the last commit."""
    progressed = read.groupBy("topic", "partition").agg((F.max("offset") + F.lit(1)).alias("_next"))
    previous = last_commits(
        offsets.where((F.col("group_id") == F.lit(group_id)) & F.col("topic").isin(*topics))
    ).drop("group_id")
    merged = progressed.join(previous, ["topic", "partition"], "full")
    return merged.select(
        F.lit(group_id).alias("group_id"),
        "topic",
        "partition",
        F.coalesce("_next", "committed_offset").alias("committed_offset"),
    )
