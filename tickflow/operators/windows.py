"""Sliding and tumbling arrival-time windows on tables.

A window is named by its end ``E`` (a whole epoch second, a multiple of the
slide) and holds rows with ``E - length <= time < E``.

Catalyst's ``window()`` expands every row once per window that covers it
before aggregating. For sums and counts we first aggregate into one-second
panes per key (a map-side combined hash aggregate), then expand each pane
into its window ends and add the panes up. The expansion then costs
``length / slide`` rows per pane instead of per tick, and both aggregations
shuffle on keys that include a time component, so a hot symbol is spread
over many tasks.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickflow.functions.time import epoch_second, sliding_window_ends

_SEC = "_sec"
_END = "_end"


def assign_windows(
    df: DataFrame, time_col: str = "arrival_ts", length: int = 5, slide: int = 1
) -> DataFrame:
    """Repeat each row once per window that holds it, adding window_start and window_end.

    Rows with a null time belong to no window.
    """
    ends = sliding_window_ends(epoch_second(F.col(time_col)), length, slide)
    return (
        df.where(F.col(time_col).isNotNull())
        .withColumn(_END, F.explode(ends))
        .withColumn("window_start", F.timestamp_seconds(F.col(_END) - F.lit(length)))
        .withColumn("window_end", F.timestamp_seconds(F.col(_END)))
        .drop(_END)
    )


def second_panes(
    df: DataFrame, keys: Sequence[str], time_col: str, sums: Mapping[str, Column]
) -> DataFrame:
    """Sum the given expressions per key and epoch second of ``time_col`` (column ``_sec``)."""
    return df.groupBy(*keys, epoch_second(F.col(time_col)).alias(_SEC)).agg(
        *[F.sum(expr).alias(name) for name, expr in sums.items()]
    )


def expand_panes(
    panes: DataFrame, keys: Sequence[str], values: Sequence[str], length: int, slide: int
) -> DataFrame:
    """Turn one-second panes into window sums keyed by (keys, ``_end``)."""
    exploded = panes.select(
        *keys, F.explode(sliding_window_ends(F.col(_SEC), length, slide)).alias(_END), *values
    )
    return exploded.groupBy(*keys, _END).agg(*[F.sum(v).alias(v) for v in values])


def sums_between_changes(
    panes: DataFrame, key: str, value: str, length: int, is_new: Column | None = None, block_seconds: int = 3600
) -> DataFrame:
    """Per key and window end, one a second, the sum of one-second panes (``key``, ``_sec``, ``value``).

    A window's sum changes only where a pane enters or leaves it, so two rows per
    pane are sorted and added up, and window ends are written out last; nothing is
    shuffled or grouped once per window. Time is cut into blocks, which spreads a
    hot key. With ``is_new`` only windows that hold such a pane are returned.
    """
    block = lambda second: F.floor(second / F.lit(block_seconds))
    amount = F.col(value).cast("decimal(20,0)")
    fresh = F.lit(1) if is_new is None else is_new.cast("int")
    enters, leaves = F.col(_SEC) + 1, F.col(_SEC) + 1 + length
    steps = panes.select(
        key, F.explode(F.sequence(block(enters), block(leaves - 1))).alias("_block"), _SEC, amount.alias("_v"), fresh.alias("_n")
    ).select(
        key, "_block",
        F.inline(F.array(
            F.struct(enters.alias("_at"), F.col("_v"), F.col("_n")),
            F.struct(leaves.alias("_at"), (-F.col("_v")).cast("decimal(20,0)").alias("_v"), (-F.col("_n")).alias("_n")),
        )),
    )
    order = Window.partitionBy(key, "_block").orderBy("_at")
    # Steps of the same second see each other's amounts; all but the last of them last no time.
    spans = steps.select(
        key, "_block", "_at", F.lead("_at").over(order).alias("_until"), F.sum("_v").over(order).alias("_v"), F.sum("_n").over(order).alias("_n")
    )
    first = F.greatest("_at", F.col("_block") * block_seconds)
    last = F.least("_until", (F.col("_block") + 1) * block_seconds) - 1
    held = spans.where("_n > 0").select(key, first.alias("_first"), last.alias("_last"), F.col("_v").cast("long").alias(value))
    return held.where("_first <= _last").select(
        key, F.explode(F.sequence("_first", "_last")).alias(_END), value
    ).select(key, F.timestamp_seconds(_END).alias("window_end"), value)


def sliding_sums(
    df: DataFrame,
    keys: Sequence[str],
    sums: Mapping[str, Column],
    time_col: str = "arrival_ts",
    length: int = 30,
    slide: int = 1,
) -> DataFrame:
    """Per key and window end, the sum of each expression over the window.

    Returns ``keys``, ``window_end`` and one column per entry of ``sums``.
    Only windows holding at least one row of the key appear.
    """
    panes = second_panes(df.where(F.col(time_col).isNotNull()), keys, time_col, sums)
    windows = expand_panes(panes, keys, list(sums), length, slide)
    return windows.select(*keys, F.timestamp_seconds(F.col(_END)).alias("window_end"), *sums)


def sliding_counts(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str = "arrival_ts",
    length: int = 5,
    slide: int = 1,
    count_name: str = "tick_count",
) -> DataFrame:
    """Per key and window end, the number of rows in the window (null keys count as a key)."""
    return sliding_sums(df, keys, {count_name: F.lit(1).cast("long")}, time_col, length, slide)
