"""Landed ticks next to the live feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickflow.operators.decode import good_ticks
from tickflow.operators.joins import as_of_join
from tickflow.sources import tables
from tickflow.sources.storage import cut_lineage


def compare_landed_to_live_prices(spark: SparkSession, tables_dir: str, live_topic: str = "mkt.ticks.v1") -> DataFrame:
    """Each landed tick with its symbol's last live price when it arrived, to see where the two feeds disagree.

    Returns seq, symbol, arrival_ts, price, live_price, live_arrival_ts and
    price_gap (landed less live price). The last three are null where no live
    tick of the symbol had arrived. Live ticks that arrive at the same time follow
    each other by partition and offset; ticks without a symbol or price are left out.
    """
    landed = tables.tick_files(spark, tables_dir).where("symbol IS NOT NULL AND price IS NOT NULL")
    messages = tables.tick_messages(spark, tables_dir).where(F.col("topic") == live_topic)
    # Copies of a message change nothing here, so they need not be removed.
    live = cut_lineage(good_ticks(messages, dedupe=False).select("symbol", "arrival_ts", "partition", "offset", "price"))
    found = as_of_join(
        landed.select("seq", "symbol", "arrival_ts", "price"), live, "symbol", "arrival_ts", ["partition", "offset"], ["price"]
    )
    return found.select(
        "seq", "symbol", "arrival_ts", "price",
        F.col("last.price").alias("live_price"),
        F.col("last.arrival_ts").alias("live_arrival_ts"),
        (F.col("price").cast("double") - F.col("last.price").cast("double")).alias("price_gap"),
    )
