"""Running sums over a totally ordered column without a single-partition window."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def prefix_sum(df: DataFrame, order_col: str, value_col: str, block: int) -> DataFrame:
    """Add ``_running``: the sum of ``value_col`` over rows with ``order_col`` <= this row's.

    ``order_col`` must be unique. Rows are grouped in blocks of ``block``
    consecutive ``order_col`` values; the within-block window sees at most
    ``block`` rows, and the across-block window sees one row per block.
    """
    blocked = df.withColumn("_block", F.floor(F.col(order_col) / F.lit(block)).cast("long"))
    within = Window.partitionBy("_block").orderBy(order_col).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    totals = blocked.groupBy("_block").agg(F.sum(value_col).alias("_block_total"))
    before = Window.orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        "_block", F.coalesce(F.sum("_block_total").over(before), F.lit(0)).alias("_offset")
    )
    return (
        blocked.withColumn("_within", F.sum(value_col).over(within))
        .join(offsets, "_block")
        .withColumn("_running", (F.col("_offset") + F.col("_within")).cast("long"))
        .drop("_block", "_within", "_offset")
    )
