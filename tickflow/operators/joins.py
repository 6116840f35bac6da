"""Joining ticks to their key's sum over a window, or to the last value known at the time."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickflow.functions.time import epoch_second
from tickflow.operators.windows import assign_windows, sliding_sums

_SEC = "_sec"
_BLOCK = "_block"


def window_sum_join(
    ticks: DataFrame,
    tick_cols: Sequence[str],
    key: str = "symbol",
    value: str = "volume",
    time_col: str = "arrival_ts",
    short: int = 5,
    long: int = 30,
    slide: int = 1,
    sum_name: str = "volume_30s",
    block_seconds: int = 3600,
    tasks: int | None = None,
) -> DataFrame:
    """Pair every tick of each short window with its key's sum of ``value`` over the long window.

    One row per tick and window end ``E`` whose short window holds it, with
    ``window_end``, ``tick_cols``, ``key`` and ``sum_name``. When the short
    window lies inside the long one every tick finds its sum, which includes
    its own value.

    With a one-second slide, a tick in second ``s`` needs the long sums of
    ``E = s+1 .. s+short`` only. Those are computed per one-second pane with
    range-framed window sums (``E = s+k`` covers panes ``s+k-long .. s+k-1``)
    inside blocks of ``block_seconds``; each pane is copied into the
    neighbouring block that needs it, so a window partition never holds more
    than a block plus ``long + short`` seconds of one key. Ticks then join
    their pane once on (key, second), and expand into their ``short`` rows
    after the join, in ``tasks`` tasks if given.
    """
    kept = ticks.where(
        F.col(key).isNotNull() & F.col(value).isNotNull() & F.col(time_col).isNotNull()
    )
    cols = [c for c in tick_cols if c != key]
    if slide != 1 or short > long:
        return _expanded_join(kept, cols, key, value, time_col, short, long, slide, sum_name)

    block = max(block_seconds, long + short)
    # Both branches below start from this one frame, with the join key's
    # null check already in place, so their plans stay identical and Spark
    # reads and de-duplicates the input once for both.
    base = kept.select(*cols, key, value, epoch_second(F.col(time_col)).alias(_SEC)).where(
        F.col(_SEC).isNotNull()
    )
    panes = base.groupBy(key, _SEC).agg(F.sum(value).alias("_v"))
    first_block = F.floor((F.col(_SEC) + F.lit(1 - short)) / F.lit(block)).cast("long")
    last_block = F.floor((F.col(_SEC) + F.lit(long - 1)) / F.lit(block)).cast("long")
    placed = panes.select(
        key,
        _SEC,
        "_v",
        F.explode(F.sequence(first_block, last_block)).alias(_BLOCK),
    ).withColumn("_home", F.col(_BLOCK) == F.floor(F.col(_SEC) / F.lit(block)))
    w = Window.partitionBy(key, _BLOCK).orderBy(_SEC)
    sums = F.array(
        *[F.sum("_v").over(w.rangeBetween(k - long, k - 1)) for k in range(1, short + 1)]
    )
    pane_sums = placed.select(key, _SEC, "_home", sums.alias("_sums")).where(F.col("_home"))

    keyed = base.select(*cols, key, _SEC)
    if tasks:
        keyed = keyed.repartition(tasks, key, _SEC)
    joined = keyed.join(pane_sums.drop("_home"), [key, _SEC], "inner")
    return joined.select(
        *cols, key, _SEC, F.posexplode("_sums").alias("_k", sum_name)
    ).select(
        F.timestamp_seconds(F.col(_SEC) + F.col("_k") + F.lit(1)).alias("window_end"),
        *cols,
        key,
        F.col(sum_name).cast("long").alias(sum_name),
    )


def _expanded_join(kept, cols, key, value, time_col, short, long, slide, sum_name):
    """General slides: sum every long window, expand ticks into short windows, equi-join."""
    sums = sliding_sums(kept, [key], {sum_name: F.col(value)}, time_col, long, slide)
    short_rows = assign_windows(kept.select(*cols, key, time_col), time_col, short, slide)
    return short_rows.join(sums, [key, "window_end"], "inner").select(
        "window_end", *cols, key, sum_name
    )


def as_of_join(
    left: DataFrame, right: DataFrame, key: str, time_col: str, order: Sequence[str], values: Sequence[str], block_seconds: int = 10
) -> DataFrame:
    """Add to each row of ``left`` the last row of ``right`` with its key and a time not after its own.

    Rows of ``right`` with equal times follow each other by ``order``. Its time
    and ``values`` come back in the struct ``last``, null where no row is
    early enough. ``key`` and ``time_col`` must not be null.

    A key's time is cut into blocks. Within a block both sides are laid in one
    order and the last right row is carried along; a block without one takes
    the last of the blocks before it. So a hot key is spread over its blocks,
    and only one row per key and block is carried further. ``right`` is read
    twice and should be materialised.
    """
    block = F.floor(epoch_second(F.col(time_col)) / F.lit(block_seconds)).alias(_BLOCK)
    known = right.select(key, time_col, block, F.struct(time_col, *order, *values).alias("_known"))
    rows = left.select("*", block)
    keys = [key, _BLOCK]
    both = rows.unionByName(known, allowMissingColumns=True).withColumn("_is_left", F.col("_known").isNull())
    so_far = Window.partitionBy(*keys).orderBy(time_col, "_is_left", "_known").rowsBetween(Window.unboundedPreceding, 0)
    within = both.withColumn("_within", F.last("_known", ignorenulls=True).over(so_far)).where("_is_left")

    closing = known.groupBy(*keys).agg(F.max("_known").alias("_closing"))
    wanted = rows.select(*keys).distinct().join(closing, keys, "full")
    blocks_before = Window.partitionBy(key).orderBy(_BLOCK).rowsBetween(Window.unboundedPreceding, -1)
    opening = wanted.select(*keys, F.last("_closing", ignorenulls=True).over(blocks_before).alias("_opening"))
    found = within.join(opening, keys, "left").withColumn("_found", F.coalesce("_within", "_opening"))
    last = F.when(F.col("_found").isNotNull(), F.struct(*[F.col(f"_found.{c}").alias(c) for c in (time_col, *values)]))
    return found.select(*left.columns, last.alias("last"))
