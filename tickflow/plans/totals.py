"""Running totals per company name and per-symbol session summaries."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickflow.functions.arithmetic import wrap_int32
from tickflow.functions.time import epoch_second
from tickflow.operators.ranking import rank_all, top_k_per_group
from tickflow.plans.inputs import decoded_ticks, landed_ticks
from tickflow.sources.storage import cut_lineage


# Ranges of 2**6 seconds, about a minute.
MINUTE_LEVEL = 6


def running_volume_by_name(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total traded volume per company name over the whole feed, ranked largest first.

    Names compare exactly; ties in total go to the smaller name by code point.
    """
    totals = decoded_ticks(spark, tables_dir, ["name", "volume"]).groupBy("name").agg(
        F.sum("volume").cast("long").alias("total_volume")
    )
    return rank_all(totals, [F.col("total_volume").desc(), F.col("name").asc()]).select(
        "name", "total_volume", "rank"
    )


def running_volume_by_name_int32(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total volume per name in 32-bit two's-complement arithmetic, wrapping like an int counter.

    The exact sum is taken as a 38-digit decimal, which cannot overflow, and
    wrapped once; adding in 32 bits gives the same value.
    """
    totals = decoded_ticks(spark, tables_dir, ["name", "volume"]).groupBy("name").agg(
        F.sum(F.col("volume").cast("decimal(38,0)")).alias("_total")
    )
    return totals.select("name", wrap_int32(F.col("_total")).alias("total_volume"))


def session_summary_by_symbol(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per symbol: ticks, volume, first and last price by arrival, price range and arrival span."""
    ticks = landed_ticks(spark, tables_dir).where(F.col("symbol").isNotNull())
    priced = F.when(F.col("price").isNotNull(), F.struct("arrival_ts", "seq", "price"))
    summary = ticks.groupBy("symbol").agg(
        F.count(F.lit(1)).alias("tick_count"),
        F.sum("volume").cast("long").alias("volume"),
        F.min(priced).alias("_first"),
        F.max(priced).alias("_last"),
        F.min("price").alias("min_price"),
        F.max("price").alias("max_price"),
        F.min("arrival_ts").alias("first_arrival"),
        F.max("arrival_ts").alias("last_arrival"),
    )
    return summary.select(
        "symbol",
        "tick_count",
        "volume",
        F.col("_first.price").alias("first_price"),
        F.col("_last.price").alias("last_price"),
        "min_price",
        "max_price",
        "first_arrival",
        "last_arrival",
    )


def running_volume_top_ten_per_second(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """After each one-second batch, the ``k`` names with the largest volume so far.

    Batches are every second from the first good tick's second to the last's,
    idle seconds included; totals never expire.
    """
    return top_totals_per_second(decoded_ticks(spark, tables_dir, ["name", "volume"]).select("name", "volume", "arrival_ts"), k)


def _ranges_within(first: Column, end: Column) -> Column:
    """The fewest aligned ranges of power-of-two length that make up [first, end): structs of level and index.

    There are two at most for each level, one from either side.
    """
    levels = F.sequence(F.lit(0), F.floor(F.log2(end - first)).cast("int"))

    def at_level(level: Column) -> Column:
        size = F.pow(F.lit(2), level).cast("long")
        left, right = F.ceil(first / size), F.floor(end / size)
        inner = left + left % 2
        ends = F.array(
            F.when((left % 2 == 1) & (left < right), left), F.when((right % 2 == 1) & (inner < right), right - 1)
        )
        return F.transform(F.filter(ends, lambda i: i.isNotNull()), lambda i: F.struct(level.alias("level"), i.alias("index")))

    return F.flatten(F.transform(levels, at_level))


def top_totals_per_second(ticks: DataFrame, k: int = 10) -> DataFrame:
    """Per second of arrival, the ``k`` names with the largest running total of volume.

    A name's total holds from one of its ticks to the next. That span is cut into
    aligned ranges of power-of-two length, and each range keeps its ``k``
    largest totals: a name outside them is outside the top ``k`` at every second
    of the range. A second then only looks at the ranges that hold it. Long
    ranges are first brought down to minutes, so idle names are not repeated
    every second. Volumes may have any sign.
    """
    spark = ticks.sparkSession
    panes = cut_lineage(
        ticks.groupBy("name", epoch_second(F.col("arrival_ts")).alias("_sec")).agg(F.sum("volume").alias("_v"))
    )
    first, last = panes.agg(F.min("_sec"), F.max("_sec")).first()
    if first is None:
        return spark.createDataFrame([], "batch_end timestamp, rank int, name string, total_volume bigint")
    seconds = last - first + 1
    order = [F.col("total_volume").desc(), F.col("name").asc()]
    per_name = Window.partitionBy("name").orderBy("_sec")
    spans = panes.select(
        "name",
        F.sum("_v").over(per_name.rowsBetween(Window.unboundedPreceding, 0)).cast("long").alias("total_volume"),
        (F.col("_sec") - first).alias("_from"),
        F.coalesce(F.lead("_sec").over(per_name) - first, F.lit(seconds)).alias("_end"),
    )
    ranges = spans.select("name", "total_volume", F.inline(_ranges_within(F.col("_from"), F.col("_end"))))
    best = top_k_per_group(ranges, ["level", "index"], order, k, "_r").drop("_r")

    def brought_down(rows: DataFrame, level: int) -> DataFrame:
        """Repeat each range's rows for the ranges of a lower level inside it, and keep ``k`` in each."""
        parts = F.pow(F.lit(2), F.col("level") - level).cast("long")
        inside = F.explode(F.sequence(F.col("index") * parts, (F.col("index") + 1) * parts - 1))
        repeated = rows.select("name", "total_volume", F.lit(level).alias("level"), inside.alias("index"))
        return top_k_per_group(repeated, ["index"], order, k)

    best = cut_lineage(best)
    minutes = brought_down(best.where(F.col("level") > MINUTE_LEVEL), MINUTE_LEVEL).drop("rank")
    ranked = brought_down(best.where(F.col("level") <= MINUTE_LEVEL).unionByName(minutes), 0)
    return ranked.select(
        F.timestamp_seconds(F.col("index") + first + 1).alias("batch_end"), "rank", "name", "total_volume"
    )
