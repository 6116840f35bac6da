"""Ranking and top-k.

``top_k_per_group`` filters ``row_number() <= k`` over a partitioned window;
Catalyst turns that into a ``WindowGroupLimit`` that keeps only k rows per
group on each mapper before the shuffle, so a hot group costs k rows per
task, not its whole size.

``rank_all`` numbers every row of a table in one total order without a
single-partition window: rows are range-partitioned on the order, numbered
inside each partition, and shifted by the row counts of the partitions
before them (a table with one row per partition).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickflow.sources.storage import cut_lineage

_PID = "_pid"
_LOCAL = "_local"


def top_k_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order: Sequence[Column],
    k: int,
    rank_col: str = "rank",
) -> DataFrame:
    """Keep the first ``k`` rows of each group in ``order``, numbered from 1 in ``rank_col``."""
    w = Window.partitionBy(*group_cols).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= k)


def rank_all(
    df: DataFrame,
    order: Sequence[Column],
    rank_col: str = "rank",
    partitions: int | None = None,
) -> DataFrame:
    """Number all rows from 1 in ``order`` (a total order: ties get distinct numbers).

    Range partitioning samples its input, and another sample would give other
    ranges; so the partitioned rows are materialised to the shared checkpoint
    folder, and both sizes and ranks come from them. The per-partition offsets table has one row per range partition,
    a proven size bound, so it is broadcast.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = cut_lineage(df.repartitionByRange(n, *order).withColumn(_PID, F.spark_partition_id()))
    numbered = ranged.withColumn(
        _LOCAL, F.row_number().over(Window.partitionBy(_PID).orderBy(*order))
    )
    sizes = ranged.groupBy(_PID).agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy(_PID).rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(_PID, F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    return (
        numbered.join(F.broadcast(offsets), _PID)
        .withColumn(rank_col, (F.col("_offset") + F.col(_LOCAL)).cast("int"))
        .drop(_PID, _LOCAL, "_offset")
    )
