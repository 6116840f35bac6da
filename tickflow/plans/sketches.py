"""Approximate answers that stay cheap at scale: distinct counts, quantiles, heavy hitters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickflow.functions.time import epoch_second, minute_start, sliding_window_ends
from tickflow.schema import TICK_FIELDS
from tickflow.sources import tables
from tickflow.sources.storage import cut_lineage


def record_hash() -> F.Column:
    """A 64-bit hash of the seven tick fields, where a null matches a null.

    ``xxhash64`` skips null arguments, so a bit mask of which fields are
    null is hashed first; records with nulls in different fields then hash
    apart.
    """
    mask = sum(
        (F.when(F.col(c).isNull(), F.lit(1 << i)).otherwise(F.lit(0)) for i, c in enumerate(TICK_FIELDS)),
        F.lit(0),
    )
    return F.xxhash64(mask, *[F.col(c) for c in TICK_FIELDS])


def approx_distinct_records_by_window(
    spark: SparkSession,
    tables_dir: str,
    length: int = 5,
    slide: int = 1,
    lg_config_k: int = 12,
) -> DataFrame:
    """Every second, the exact tick count and an estimate of distinct records over the last five.

    Each one-second pane keeps a mergeable HLL sketch of its record hashes;
    a window unions the sketches of its panes, so the cost per window does
    not grow with the ticks it holds. ``lg_config_k`` = 12 gives about 1.6%
    relative standard error, and small windows are counted nearly exactly.
    """
    ticks = tables.tick_files(spark, tables_dir).where(F.col("arrival_ts").isNotNull())
    panes = ticks.groupBy(epoch_second(F.col("arrival_ts")).alias("_sec")).agg(
        F.count(F.lit(1)).alias("_n"), F.hll_sketch_agg(record_hash(), lg_config_k).alias("_hll")
    )
    windows = panes.select(
        F.explode(sliding_window_ends(F.col("_sec"), length, slide)).alias("_end"), "_n", "_hll"
    ).groupBy("_end").agg(
        F.sum("_n").alias("tick_count"), F.hll_union_agg("_hll", True).alias("_hll")
    )
    return windows.select(
        F.timestamp_seconds("_end").alias("window_end"),
        "tick_count",
        F.hll_sketch_estimate("_hll").cast("double").alias("distinct_estimate"),
    )


def approx_price_quantiles_by_symbol_minute(
    spark: SparkSession, tables_dir: str, accuracy: int = 10_000
) -> DataFrame:
    """Median and 95th-percentile price per symbol and minute of arrival, within a small rank error.

    ``percentile_approx`` keeps a bounded quantile summary per group; its
    rank error is at most n / ``accuracy``.
    """
    ticks = tables.tick_files(spark, tables_dir).where(
        F.col("symbol").isNotNull() & F.col("price").isNotNull()
    )
    q = ticks.groupBy("symbol", minute_start(F.col("arrival_ts")).alias("minute_start")).agg(
        F.count(F.lit(1)).alias("tick_count"),
        F.percentile_approx("price", [0.5, 0.95], accuracy).alias("_q"),
    )
    return q.select(
        "symbol",
        "minute_start",
        "tick_count",
        F.col("_q")[0].cast("float").alias("p50"),
        F.col("_q")[1].cast("float").alias("p95"),
    )


def approx_heavy_symbols(spark: SparkSession, tables_dir: str, phi: float = 0.01) -> DataFrame:
    """Symbols carrying at least ``phi`` of all traded volume, with their share.

    One pass over the ticks sums volume per symbol with a map-side combine
    (so a hot symbol costs one row per task); the per-symbol table is then
    small, and the overall total comes from it rather than from a second
    scan. Shares are exact, which meets any approximation bound.
    """
    ticks = tables.tick_files(spark, tables_dir).where(
        F.col("symbol").isNotNull() & F.col("volume").isNotNull()
    )
    sums = cut_lineage(
        ticks.groupBy("symbol").agg(F.sum(F.col("volume").cast("decimal(38,0)")).alias("_v"))
    )
    total = sums.agg(F.sum("_v").alias("t")).first()["t"]
    if total is None or total == 0:
        return spark.createDataFrame([], "symbol string, volume_share double")
    share = F.col("_v").cast("double") / F.lit(float(total))
    return sums.select("symbol", share.alias("volume_share")).where(F.col("volume_share") >= F.lit(phi))
