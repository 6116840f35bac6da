"""Checks on landed ticks: name filter, stale trades and listing mismatches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickflow.operators.sizing import broadcast_if_small
from tickflow.sources import tables


def filter_ticks_by_name(spark: SparkSession, tables_dir: str, name: str = "Apple") -> DataFrame:
    """Landed ticks whose company name equals ``name`` exactly (case, spaces and Unicode matter).

    The equality is pushed into the Parquet scan.
    """
    return tables.tick_files(spark, tables_dir).where(F.col("name") == F.lit(name))


def stale_trade_ticks(
    spark: SparkSession, tables_dir: str, threshold_seconds: float = 60.0
) -> DataFrame:
    """Landed ticks whose trade happened more than ``threshold_seconds`` before arrival."""
    ticks = tables.tick_files(spark, tables_dir).where(F.col("last_trade_time").isNotNull())
    lag = (F.unix_micros("arrival_ts") - F.unix_micros("last_trade_time")).cast("double") / F.lit(1e6)
    return (
        ticks.select("seq", "symbol", "arrival_ts", "last_trade_time", lag.alias("lag_seconds"))
        .where(F.col("lag_seconds") > F.lit(float(threshold_seconds)))
    )


def symbol_name_mismatch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed ticks whose symbol is unlisted or whose name differs from the listed name.

    The listings side is broadcast when its size is within bounds, so the
    hot symbol's ticks never meet in one task; otherwise a shuffled join
    with adaptive skew handling runs.
    """
    ticks = tables.tick_files(spark, tables_dir).where(F.col("symbol").isNotNull())
    listed = tables.listings(spark, tables_dir).select(
        "symbol", F.col("name").alias("listed_name"), F.lit(True).alias("_listed")
    )
    joined = ticks.select("seq", "symbol", "name").join(
        broadcast_if_small(listed), "symbol", "left"
    )
    issue = (
        F.when(F.col("_listed").isNull(), F.lit("unlisted"))
        .when(F.col("name").isNull() | (F.col("name") != F.col("listed_name")), F.lit("name_mismatch"))
    )
    return (
        joined.withColumn("issue", issue)
        .where(F.col("issue").isNotNull())
        .select("seq", "symbol", "name", "listed_name", "issue")
    )


def dormant_listings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listed symbols with no landed tick at all, to find stale entries in the listing.

    An anti-join of the listings against the distinct traded symbols; the
    distinct symbols are pre-aggregated on every mapper, so the hot symbol
    costs one row per task.
    """
    traded = tables.tick_files(spark, tables_dir).where(F.col("symbol").isNotNull()).select("symbol").distinct()
    listed = tables.listings(spark, tables_dir)
    return listed.join(traded, "symbol", "left_anti").select(
        "symbol", "name", "currency", "stockExchange", "sector", "listed_on"
    )
