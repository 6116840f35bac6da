"""Pearson correlation of the minute-to-minute changes of every two symbols.

Every two symbols give a row, so the work grows with their square. It is done as
products of matrices: symbols are dealt into blocks and time into spans, and a
task takes two blocks in one span. Between ticks a price does not change, so
only changes are shuffled. Sums of the spans add up to the correlation.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Symbols of a block and minutes of a span: a task holds some matrices of 2 x 128 x 4,096 numbers.
BLOCK_SYMBOLS = 128
SPAN_MINUTES = 4096

_SUMS = ["n", "x", "y", "xx", "yy", "xy", "x_varies", "y_varies"]


def price_changes(closings: DataFrame) -> DataFrame:
    """The change against the minute before at minutes with ticks: symbol, minute, change (null at a symbol's first)."""
    before = F.lag("closing").over(Window.partitionBy("symbol").orderBy("minute"))
    return closings.select("symbol", "minute", (F.col("closing") / before - 1).alias("change"))


def _matrices(rows: pd.DataFrame, start: int, end: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Of each symbol and minute: whether the change is known, its distance from the mean, and whether it is not the final one."""
    minutes = np.arange(start, end)
    known = (minutes > rows["first"].to_numpy()[:, None]).astype(float)
    change = np.zeros(known.shape)
    for row, (at, values) in enumerate(zip(rows["minutes"], rows["changes"])):
        if at is not None:
            change[row, np.asarray(at, dtype=np.int64) - start] = values
    differs = (change != rows["final"].to_numpy()[:, None]) * known
    return known, (change - rows["mean"].to_numpy()[:, None]) * known, differs


def _pair_sums(rows: pd.DataFrame, last: int, span_minutes: int) -> pd.DataFrame:
    """Sums over one span for every pair of a symbol of the one block with one of the other."""
    one, other, span = (int(rows[c].iloc[0]) for c in ("one", "other", "span"))
    rows = rows.sort_values("symbol")
    left, right = rows[rows["block"] == one], rows[rows["block"] == other]
    start, end = span * span_minutes, min((span + 1) * span_minutes, last + 1)
    (k, x, p), (m, y, q) = (_matrices(side, start, end) for side in (left, right))
    sums = [k @ m.T, x @ m.T, k @ y.T, x**2 @ m.T, k @ (y**2).T, x @ y.T, p @ m.T, k @ q.T]
    # Within a block each two symbols are taken once.
    i, j = np.triu_indices(len(left), 1) if one == other else np.indices((len(left), len(right))).reshape(2, -1)
    names = {"a": left["symbol"].to_numpy()[i], "b": right["symbol"].to_numpy()[j]}
    return pd.DataFrame(names | {name: total[i, j] for name, total in zip(_SUMS, sums)})


def correlate_changes(
    changes: DataFrame, last: int, block_symbols: int = BLOCK_SYMBOLS, span_minutes: int = SPAN_MINUTES
) -> DataFrame:
    """One row per two symbols: symbol_a, symbol_b (in order), minute_count and correlation.

    Both changes are known from the minute after the later symbol's first price
    up to ``last``. The correlation is null if either symbol's changes there are
    all equal or there are none. ``changes`` is read more than once and should
    be materialised.
    """
    symbols = changes.groupBy("symbol").agg(
        F.min("minute").alias("first"),
        F.coalesce(F.try_divide(F.sum("change"), F.lit(last) - F.min("minute")), F.lit(0.0)).alias("mean"),
        F.coalesce(F.max(F.when(F.col("minute") == last, F.col("change"))), F.lit(0.0)).alias("final"),
    )
    blocks = -(-symbols.count() // block_symbols)
    span = lambda minute: F.floor(minute / F.lit(span_minutes))
    # A symbol without ticks in a span still has known changes there, all zero.
    spans = symbols.withColumn("span", F.explode(F.sequence(span(F.col("first")), span(F.lit(last)))))
    found = changes.where("change IS NOT NULL").groupBy("symbol", span(F.col("minute")).alias("span")).agg(
        F.collect_list(F.struct("minute", "change")).alias("found")
    )
    block = F.pmod(F.xxhash64("symbol"), F.lit(blocks))
    dealt = spans.join(found, ["symbol", "span"], "left").select(
        "symbol", "span", "first", "mean", "final", F.col("found.minute").alias("minutes"), F.col("found.change").alias("changes"),
        block.alias("block"), F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("_with"),
    )
    tasks = dealt.withColumn("one", F.least("block", "_with")).withColumn("other", F.greatest("block", "_with")).drop("_with")
    schema = "a string, b string, " + ", ".join(f"{name} double" for name in _SUMS)
    sums = tasks.groupBy("one", "other", "span").applyInPandas(lambda rows: _pair_sums(rows, last, span_minutes), schema)

    total = sums.groupBy("a", "b").agg(*[F.sum(name).alias(name) for name in _SUMS])
    together = F.expr("xy - x * y / n")
    spread = F.sqrt(F.expr("xx - x * x / n")) * F.sqrt(F.expr("yy - y * y / n"))
    return total.select(
        F.least("a", "b").alias("symbol_a"),
        F.greatest("a", "b").alias("symbol_b"),
        F.col("n").cast("long").alias("minute_count"),
        F.when((F.col("x_varies") > 0) & (F.col("y_varies") > 0), together / spread).alias("correlation"),
    )
