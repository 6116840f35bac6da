"""Sets of message positions, kept as ranges of offsets.

Offsets of a topic partition follow each other, so all messages read so far
are a few ranges per partition, however many they are. Ranges are rows with
topic, partition, first and last (both included). Work on long ranges is cut
into blocks of offsets, so no task holds a whole partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BLOCK_OFFSETS = 100_000

_BLOCK = "_block"


def _joined(ranges: DataFrame, keys: list[str]) -> DataFrame:
    """Put together ranges of the same keys that overlap or follow each other."""
    order = Window.partitionBy(*keys).orderBy("first", "last")
    before = F.max("last").over(order.rowsBetween(Window.unboundedPreceding, -1))
    opened = ranges.withColumn("_opens", F.when(F.col("first") <= before + 1, 0).otherwise(1))
    numbered = opened.withColumn("_range", F.sum("_opens").over(order.rowsBetween(Window.unboundedPreceding, 0)))
    return numbered.groupBy(*keys, "_range").agg(F.min("first").alias("first"), F.max("last").alias("last")).drop("_range")


def _in_blocks(ranges: DataFrame) -> DataFrame:
    """Ranges cut at the edges of blocks, with their block."""
    first, last = F.floor(F.col("first") / BLOCK_OFFSETS), F.floor(F.col("last") / BLOCK_OFFSETS)
    start = F.col(_BLOCK) * BLOCK_OFFSETS
    return ranges.withColumn(_BLOCK, F.explode(F.sequence(first, last))).select(
        "topic", "partition", _BLOCK,
        F.greatest("first", start).alias("first"), F.least("last", start + BLOCK_OFFSETS - 1).alias("last"),
    )


def position_ranges(messages: DataFrame, earlier: DataFrame | None = None) -> DataFrame:
    """The ranges that hold exactly the positions of ``messages`` and of ``earlier`` ranges.

    Only ranges that reach an edge of their block, two a block at most, are joined
    across blocks. So positions full of gaps do not meet in one task either.
    """
    points = messages.select("topic", "partition", F.col("offset").alias("first"), F.col("offset").alias("last"))
    blocks = points.withColumn(_BLOCK, F.floor(F.col("first") / BLOCK_OFFSETS))
    if earlier is not None:
        blocks = blocks.unionByName(_in_blocks(earlier))
    ranges = _joined(blocks, ["topic", "partition", _BLOCK])
    start = F.col(_BLOCK) * BLOCK_OFFSETS
    at_edge = (F.col("first") == start) | (F.col("last") == start + BLOCK_OFFSETS - 1)
    across = _joined(ranges.where(at_edge).drop(_BLOCK), ["topic", "partition"])
    return across.unionByName(ranges.where(~at_edge).drop(_BLOCK))


def unread_messages(messages: DataFrame, read: DataFrame | None = None) -> DataFrame:
    """Messages outside the ranges ``read``, each position once.

    Ranges are laid among the messages of their block in order of offsets, so
    every message only looks back at what lies before it.
    """
    keys = ["topic", "partition", _BLOCK]
    rows = messages.withColumn(_BLOCK, F.floor(F.col("offset") / BLOCK_OFFSETS)).withColumn("_last", F.lit(None).cast("long"))
    if read is not None:
        cut = _in_blocks(read).withColumnsRenamed({"first": "offset", "last": "_last"})
        rows = rows.unionByName(cut, allowMissingColumns=True)
    order = Window.partitionBy(*keys).orderBy("offset", F.col("_last").desc_nulls_last())
    marked = rows.withColumn(
        "_read_to", F.max("_last").over(order.rowsBetween(Window.unboundedPreceding, 0))
    ).withColumn("_before", F.lag("offset").over(order))
    new = F.col("_last").isNull() & F.coalesce(F.col("_read_to") < F.col("offset"), F.lit(True))
    first_copy = F.coalesce(F.col("_before") != F.col("offset"), F.lit(True))
    return marked.where(new & first_copy).select(*messages.columns)
