"""Alerts on ticks whose price jumps, kept right however late ticks arrive.

A tick is judged against its symbol's tick before. A late tick therefore
changes the alert of the tick after it, too. All ticks are kept in slots of time,
with the first and last of each symbol and slot beside them. A batch reads back
the slots that it touches; from all others it needs only those firsts and lasts.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickflow.sinks.time_log import slot_of
from tickflow.streaming.jobs import new_tick_batches, start_query
from tickflow.streaming.relay import write_batch

SLOT_SECONDS = 300

_ALERT = ["partition", "offset", "symbol", "arrival_ts", "price", "old_price", "change"]


def is_jump(price: Column, old_price: Column, threshold: float) -> Column:
    """Whether a price differs from the old one by at least ``threshold`` times its size.

    The threshold counts as the decimal that it is written as, so a tenth is exactly a tenth.
    """
    share = Fraction(str(threshold))
    new, old = price.cast("double"), old_price.cast("double")
    return (new != old) & (F.abs(new - old) * share.denominator >= F.abs(old) * share.numerator)


def _alerts(ticks: DataFrame, edges: DataFrame, touched: DataFrame, counts: Column, threshold: float) -> DataFrame:
    """Alerts of all ticks in the ``touched`` symbols and slots, and of the first tick after each of them.

    Only rows where ``counts`` holds are known. Slots without such rows stay in
    place, so that the ticks judged are the same before a batch and after it.
    """
    ticks = ticks.where(counts)
    ends = edges.groupBy("symbol", "slot").agg(
        F.min(F.when(counts, F.col("first"))).alias("first"), F.max(F.when(counts, F.col("last"))).alias("last")
    )
    marked = ends.join(touched.select("symbol").distinct(), "symbol", "left_semi").join(
        touched.withColumn("_touched", F.lit(True)), ["symbol", "slot"], "left"
    )
    by_slot = Window.partitionBy("symbol").orderBy("slot")
    before = F.last("last", ignorenulls=True).over(by_slot.rowsBetween(Window.unboundedPreceding, -1))
    opened = marked.select(
        "symbol", "slot", "first", "_touched", before.alias("_before"), F.lag("_touched").over(by_slot).alias("_after")
    )
    inside = Window.partitionBy("symbol", "slot").orderBy("tick")
    within = ticks.withColumn("_lag", F.lag("tick").over(inside))
    within = within.join(opened.where("_touched").select("symbol", "slot", "_before"), ["symbol", "slot"])
    judged = within.select("symbol", "tick", F.coalesce("_lag", "_before").alias("old")).union(
        opened.where("_touched IS NULL AND _after").select("symbol", "first", "_before")
    )
    found = judged.where(is_jump(F.col("tick.price"), F.col("old.price"), threshold))
    new, old = F.col("tick.price").cast("double"), F.col("old.price").cast("double")
    return found.select(
        "tick.partition", "tick.offset", "symbol", "tick.arrival_ts", "tick.price", F.col("old.price").alias("old_price"),
        F.try_divide(new - old, old).alias("change"),
    )


def start_price_jump_alerts(
    messages: DataFrame, out: str, checkpoint: str, threshold: float = 0.1, copies: bool = True, **trigger
):
    """Ticks whose price jumps by ``threshold`` or more; every batch writes new, changed and withdrawn alerts.

    ``messages`` is the stream of one topic. Ticks follow each other by arrival
    time, partition and offset. No tick is dropped for lateness. ``status`` tells
    how an alert stands to what was reported before: new, changed or withdrawn.
    """

    def report(ticks: DataFrame, batch_id: int) -> None:
        spark = ticks.sparkSession
        number = F.lit(batch_id).cast("long").alias("added_by")
        tick = F.struct("arrival_ts", "partition", "offset", "price").alias("tick")
        added = ticks.select("symbol", slot_of(F.col("arrival_ts"), SLOT_SECONDS).alias("slot"), tick, number).persist()
        try:
            # As many slots as the batch touches.
            slots = [row.slot for row in added.select("slot").distinct().collect()]
            # A repeated batch adds the same rows again; they are read once.
            added.write.mode("append").partitionBy("slot").parquet(f"{out}/ticks")
            ends = added.groupBy("symbol", "slot", "added_by").agg(F.min("tick").alias("first"), F.max("tick").alias("last"))
            ends.write.mode("append").parquet(f"{out}/edges")
            touched = added.select("symbol", "slot").distinct().persist()
            kept = spark.read.schema(added.schema).parquet(f"{out}/ticks").where(F.col("slot").isin(slots))
            kept = kept.join(touched, ["symbol", "slot"], "left_semi").distinct()
            edges = spark.read.schema(ends.schema).parquet(f"{out}/edges")
            now, before = (
                _alerts(kept, edges, touched, counts, threshold)
                for counts in (F.col("added_by") <= batch_id, F.col("added_by") < batch_id)
            )
            write_batch(_differences(now, before), f"{out}/results", batch_id, ["partition", "offset"])
            touched.unpersist()
        finally:
            added.unpersist()

    return start_query(messages, new_tick_batches(out, report, copies), checkpoint, "append", **trigger)


def _differences(now: DataFrame, before: DataFrame) -> DataFrame:
    """Alerts that are new, changed or withdrawn, with their ``status``."""
    sides = now.select(*_ALERT, F.lit(True).alias("_now")).union(before.select(*_ALERT, F.lit(False)))
    alert = F.struct(*_ALERT)
    both = sides.groupBy("partition", "offset").agg(
        F.max(F.when(F.col("_now"), alert)).alias("now"), F.max(F.when(~F.col("_now"), alert)).alias("before")
    )
    status = F.when(F.col("before").isNull(), "new").when(F.col("now").isNull(), "withdrawn").otherwise("changed")
    changed = both.where(~F.col("now").eqNullSafe(F.col("before"))).withColumn("status", status)
    return changed.select(F.coalesce("now", "before").alias("alert"), "status").select("alert.*", "status")


def read_price_jump_alerts(spark: SparkSession, out: str) -> DataFrame:
    """The alerts that stand after the last batch."""
    written = spark.read.parquet(f"{out}/results")
    last = written.groupBy("partition", "offset").agg(F.max_by(F.struct(*_ALERT, "status"), "batch_id").alias("last"))
    return last.select("last.*").where("status <> 'withdrawn'").select(*_ALERT)
