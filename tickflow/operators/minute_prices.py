"""Prices known at whole minutes: the last tick before the minute, however old.

A minute is numbered by the minutes since the epoch. Ticks count from the first
whole minute after their arrival. Only minutes with ticks are stored and
shuffled; those between follow from them.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: More than the numbers that a 64-bit integer can have.
_ABOVE_LONG = Decimal(2) * 10**19


def time_order(time: Column, number: Column) -> Column:
    """Order by time, then by a 64-bit number, as one decimal.

    Aggregates that keep a decimal run by hashing; with a struct they sort their whole input.
    """
    return F.unix_micros(time).cast("decimal(38,0)") * F.lit(_ABOVE_LONG) + number.cast("decimal(38,0)")


def minute_closings(ticks: DataFrame) -> DataFrame:
    """First and last price of each symbol's ticks that become known at a minute: symbol, minute, opening, closing.

    Ticks without a symbol or without a finite price above zero are left out.
    """
    priced = ticks.where("symbol IS NOT NULL AND price > 0 AND price < FLOAT('Infinity')")
    minute = F.floor(F.unix_micros("arrival_ts") / F.lit(60_000_000)) + 1
    order = time_order(F.col("arrival_ts"), F.col("seq"))
    return priced.select("symbol", minute.alias("minute"), F.col("price").cast("double").alias("price"), order.alias("_order")).groupBy(
        "symbol", "minute"
    ).agg(F.min_by("price", "_order").alias("opening"), F.max_by("price", "_order").alias("closing"))


def last_minute(closings: DataFrame) -> int | None:
    """The last minute with new prices, or None without any."""
    return closings.agg(F.max("minute")).first()[0]


def price_at_every_minute(closings: DataFrame, last: int | None) -> DataFrame:
    """Repeat each closing at all minutes up to the symbol's next one, or up to ``last``."""
    by_symbol = Window.partitionBy("symbol").orderBy("minute")
    until = F.coalesce(F.lead("minute").over(by_symbol) - 1, F.lit(last).cast("long"))
    rest = [c for c in closings.columns if c != "minute"]
    return closings.withColumn("_until", until).select(*rest, F.explode(F.sequence("minute", "_until")).alias("minute"))
