"""How prices move from minute to minute: sector indices and correlations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickflow.operators.correlation import correlate_changes, price_changes
from tickflow.operators.minute_prices import last_minute, minute_closings, price_at_every_minute
from tickflow.sources import tables
from tickflow.sources.storage import cut_lineage


def sector_index_by_minute(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each minute, the mean price of a sector's symbols in percent of their first prices.

    Returns minute_end, sector, index_value and symbol_count. A symbol counts
    from its first tick on, with its last known price, however old. Listed
    symbols without a sector form one of their own (null); ticks of unlisted
    symbols or without a finite price above zero are left out.
    """
    listed = tables.listings(spark, tables_dir).select("symbol", "sector")
    closings = cut_lineage(minute_closings(tables.tick_files(spark, tables_dir)).join(listed, "symbol"))
    base = closings.groupBy("symbol").agg(F.min_by("opening", "minute").alias("base"))
    known = price_at_every_minute(closings.join(base, "symbol"), last_minute(closings))
    return known.groupBy("minute", "sector").agg(
        (F.avg(F.col("closing") / F.col("base")) * 100).alias("index_value"), F.count(F.lit(1)).alias("symbol_count")
    ).select(F.timestamp_seconds(F.col("minute") * 60).alias("minute_end"), "sector", "index_value", "symbol_count")


def correlate_symbol_prices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How closely the prices of every two symbols move together, to find hedges and twin listings.

    Returns symbol_a, symbol_b, minute_count (minutes at which both changes are
    known) and the correlation of their changes from minute to minute, null
    where either price changes evenly or not at all. Symbols without a priced tick are left out.
    """
    closings = minute_closings(tables.tick_files(spark, tables_dir))
    changes = cut_lineage(price_changes(closings))
    return correlate_changes(changes, last_minute(changes) or 0)
