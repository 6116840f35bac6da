"""Arrival-time window jobs: counts, sums, joins, rankings, bars and VWAP.

Windows are named by their end ``E``, a whole epoch second; the window
ending at ``E`` of length ``L`` holds rows with ``E - L <= arrival_ts < E``.
Jobs on ``tick_files`` use typed ticks directly; jobs on ``tick_messages``
decode and de-duplicate the raw records first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickflow.functions.time import epoch_second, minute_start, sliding_window_ends
from tickflow.operators.joins import window_sum_join
from tickflow.operators.ranking import top_k_per_group
from tickflow.operators.sizing import tasks_for
from tickflow.operators.windows import (
    assign_windows,
    sliding_counts,
    sliding_sums,
)
from tickflow.plans.inputs import decoded_ticks, landed_ticks
from tickflow.schema import TICK_FIELDS
from tickflow.sources import tables
from tickflow.sources.storage import cut_lineage


# ---------------------------------------------------------------------------
# Typed tick files
# ---------------------------------------------------------------------------


def assign_sliding_windows(
    spark: SparkSession,
    tables_dir: str,
    length: int = 5,
    slide: int = 1,
    time_col: str = "arrival_ts",
) -> DataFrame:
    """Repeat each tick once per sliding window of ``time_col`` that covers it."""
    ticks = landed_ticks(spark, tables_dir).select("seq", time_col)
    return assign_windows(ticks, time_col, length, slide).select("seq", "window_start", "window_end")


def window_count_by_name(
    spark: SparkSession, tables_dir: str, length: int = 5, slide: int = 1
) -> DataFrame:
    """Every second, each company name's tick count over the last five seconds."""
    ticks = landed_ticks(spark, tables_dir).where(F.col("name").isNotNull())
    return sliding_counts(ticks, ["name"], "arrival_ts", length, slide).select(
        "name", "window_end", "tick_count"
    )


def window_record_counts(
    spark: SparkSession, tables_dir: str, length: int = 5, slide: int = 3
) -> DataFrame:
    """Every three seconds, how often each distinct seven-field record occurs in the last five.

    Counts above one expose repeated ticks. Null fields match each other.
    """
    ticks = landed_ticks(spark, tables_dir)
    counts = sliding_counts(ticks, list(TICK_FIELDS), "arrival_ts", length, slide, "record_count")
    return counts.select("window_end", *TICK_FIELDS, "record_count")


def window_volume_by_symbol(
    spark: SparkSession, tables_dir: str, length: int = 30, slide: int = 1
) -> DataFrame:
    """Every second, each symbol's 64-bit volume over the last thirty seconds of arrival."""
    ticks = landed_ticks(spark, tables_dir).where(
        F.col("symbol").isNotNull() & F.col("volume").isNotNull()
    )
    return sliding_sums(
        ticks, ["symbol"], {"volume_30s": F.col("volume")}, "arrival_ts", length, slide
    ).select("symbol", "window_end", "volume_30s")


def trade_time_window_volume(
    spark: SparkSession, tables_dir: str, length: int = 30, slide: int = 1
) -> DataFrame:
    """Every second, each symbol's volume over the last thirty seconds of trade time."""
    ticks = landed_ticks(spark, tables_dir).where(
        F.col("symbol").isNotNull() & F.col("volume").isNotNull() & F.col("last_trade_time").isNotNull()
    )
    return sliding_sums(
        ticks, ["symbol"], {"volume_30s": F.col("volume")}, "last_trade_time", length, slide
    ).select("symbol", "window_end", "volume_30s")


def vwap_by_window(
    spark: SparkSession, tables_dir: str, length: int = 30, slide: int = 1
) -> DataFrame:
    """Every second, each symbol's volume-weighted average price over the last thirty seconds."""
    ticks = landed_ticks(spark, tables_dir).where(
        F.col("symbol").isNotNull() & F.col("price").isNotNull() & F.col("volume").isNotNull()
    )
    sums = sliding_sums(
        ticks,
        ["symbol"],
        {
            "volume_30s": F.col("volume"),
            "_notional": F.col("price").cast("double") * F.col("volume").cast("double"),
        },
        "arrival_ts",
        length,
        slide,
    )
    return sums.select(
        "symbol",
        "window_end",
        "volume_30s",
        F.try_divide("_notional", F.col("volume_30s").cast("double")).alias("vwap"),
    )


def join_ticks_to_window_volume(
    spark: SparkSession, tables_dir: str, short: int = 5, long: int = 30, slide: int = 1
) -> DataFrame:
    """Every second, each tick of the last five seconds with its symbol's thirty-second volume."""
    ticks = landed_ticks(spark, tables_dir)
    return window_sum_join(ticks, ["seq", "name"], short=short, long=long, slide=slide).select(
        "window_end", "seq", "symbol", "name", "volume_30s"
    )


def top_ten_ticks_per_window(
    spark: SparkSession, tables_dir: str, k: int = 10, short: int = 5, long: int = 30
) -> DataFrame:
    """Each second, the ``k`` ticks of the last five seconds whose symbols traded most over thirty."""
    joined = join_ticks_to_window_volume(spark, tables_dir, short, long)
    order = [F.col("volume_30s").desc(), F.col("symbol").asc(), F.col("seq").asc()]
    return top_k_per_group(joined, ["window_end"], order, k).select(
        "window_end", "rank", "seq", "symbol", "name", "volume_30s"
    )


def top_symbols_by_window_volume(
    spark: SparkSession, tables_dir: str, k: int = 10, length: int = 30
) -> DataFrame:
    """Each second, the ``k`` symbols with the most volume over the last thirty seconds."""
    sums = window_volume_by_symbol(spark, tables_dir, length)
    order = [F.col("volume_30s").desc(), F.col("symbol").asc()]
    return top_k_per_group(sums, ["window_end"], order, k).select(
        "window_end", "rank", "symbol", "volume_30s"
    )


def tumbling_minute_volume(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tick count and 64-bit volume per symbol for each whole minute of arrival."""
    ticks = landed_ticks(spark, tables_dir).where(F.col("symbol").isNotNull())
    return ticks.groupBy("symbol", minute_start(F.col("arrival_ts")).alias("minute_start")).agg(
        F.count(F.lit(1)).alias("tick_count"),
        F.sum("volume").cast("long").alias("volume_sum"),
    )


def ohlc_bars_by_minute(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One-minute open/high/low/close bars with volume per symbol, in arrival order."""
    ticks = landed_ticks(spark, tables_dir).where(
        F.col("symbol").isNotNull() & F.col("price").isNotNull() & F.col("volume").isNotNull()
    )
    order = F.struct("arrival_ts", "seq", "price")
    bars = ticks.groupBy("symbol", minute_start(F.col("arrival_ts")).alias("minute_start")).agg(
        F.min(order).alias("_first"),
        F.max("price").alias("high"),
        F.min("price").alias("low"),
        F.max(order).alias("_last"),
        F.sum("volume").cast("long").alias("volume"),
        F.count(F.lit(1)).alias("tick_count"),
    )
    return bars.select(
        "symbol",
        "minute_start",
        F.col("_first.price").alias("open"),
        "high",
        "low",
        F.col("_last.price").alias("close"),
        "volume",
        "tick_count",
    )


# ---------------------------------------------------------------------------
# Raw topic records
# ---------------------------------------------------------------------------


def count_apple_ticks_by_window(
    spark: SparkSession,
    tables_dir: str,
    name: str = "Apple",
    length: int = 5,
    slide: int = 1,
) -> DataFrame:
    """Every second, the number of ``name`` ticks that arrived in the last five seconds.

    Empty windows between the first window holding a ``name`` tick and the
    last window holding any good tick report zero. The per-second pane table
    (one row per second with any good tick) is materialised once: it yields
    both the zero-fill bounds and the counts.
    """
    ticks = decoded_ticks(spark, tables_dir, ["name"])
    panes = cut_lineage(
        ticks.groupBy(epoch_second(F.col("arrival_ts")).alias("_sec")).agg(
            F.count_if(F.col("name") == F.lit(name)).alias("_hits")
        )
    )
    bounds = panes.agg(
        F.min(F.when(F.col("_hits") > 0, F.col("_sec"))).alias("lo"), F.max("_sec").alias("hi")
    ).first()
    schema = "window_end timestamp, tick_count bigint"
    if bounds is None or bounds["lo"] is None:
        return spark.createDataFrame([], schema)
    first_end = bounds["lo"] + 1
    first_end += (-first_end) % slide
    last_end = bounds["hi"] + length
    last_end -= last_end % slide
    hits = panes.where(F.col("_hits") > 0).select(
        F.explode(sliding_window_ends(F.col("_sec"), length, slide)).alias("_end"), "_hits"
    )
    zeros = spark.range(first_end, last_end + 1, slide).select(
        F.col("id").alias("_end"), F.lit(0).cast("long").alias("_hits")
    )
    counts = hits.unionByName(zeros).groupBy("_end").agg(F.sum("_hits").alias("tick_count"))
    return counts.select(F.timestamp_seconds("_end").alias("window_end"), "tick_count")


def count_apple_records_by_window(
    spark: SparkSession,
    tables_dir: str,
    name: str = "Apple",
    length: int = 5,
    slide: int = 3,
) -> DataFrame:
    """Every three seconds, how often each distinct ``name`` tick record arrived in the last five."""
    ticks = decoded_ticks(spark, tables_dir).where(F.col("name") == F.lit(name))
    counts = sliding_counts(ticks, list(TICK_FIELDS), "arrival_ts", length, slide, "record_count")
    return counts.select("window_end", *TICK_FIELDS, "record_count")


def join_recent_ticks_to_symbol_volume(
    spark: SparkSession,
    tables_dir: str,
    k: int = 10,
    short: int = 5,
    long: int = 30,
) -> DataFrame:
    """Every second, the ``k`` ticks of the last five seconds whose symbols had most volume over thirty.

    Each good tick of the short window is paired with its symbol's volume
    over the long window; pairs are ranked by that volume, then symbol, then
    message position.
    """
    ticks = decoded_ticks(spark, tables_dir, ["symbol", "name", "volume"])
    # Ranking sorts every tick once per window, so a large table needs more tasks here, too.
    tasks = tasks_for(tables.tick_messages(spark, tables_dir))
    joined = window_sum_join(ticks, ["topic", "partition", "offset", "name"], short=short, long=long, tasks=tasks)
    order = [
        F.col("volume_30s").desc(),
        F.col("symbol").asc(),
        F.col("topic").asc(),
        F.col("partition").asc(),
        F.col("offset").asc(),
    ]
    return top_k_per_group(joined, ["window_end"], order, k).select(
        "window_end", "rank", "symbol", "name", "volume_30s", "topic", "partition", "offset"
    )


def quote_spread_by_symbol_minute(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per symbol and minute of arrival: high, low, VWAP and the high-low spread relative to VWAP.

    A wide spread within one minute flags erratic or mistyped quotes. Ticks
    with a null symbol, price or volume are left out; prices are their exact
    32-bit float values.
    """
    ticks = landed_ticks(spark, tables_dir).where(
        F.col("symbol").isNotNull() & F.col("price").isNotNull() & F.col("volume").isNotNull()
    )
    bars = ticks.groupBy("symbol", minute_start(F.col("arrival_ts")).alias("minute_start")).agg(
        F.max("price").alias("high"),
        F.min("price").alias("low"),
        F.sum("volume").cast("long").alias("volume"),
        F.sum(F.col("price").cast("double") * F.col("volume").cast("double")).alias("_notional"),
    )
    vwap = F.try_divide("_notional", F.col("volume").cast("double"))
    return bars.select(
        "symbol",
        "minute_start",
        "high",
        "low",
        vwap.alias("vwap"),
        F.try_divide(F.col("high").cast("double") - F.col("low").cast("double"), vwap).alias("spread_ratio"),
    )
