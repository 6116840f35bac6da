"""Partial counts and sums that batches add, read back for the times they concern.

Rows lie in slots of time, so a batch that changes some minutes reads those
minutes and not the whole history, however late its rows are. Nothing is ever
rewritten: current values come from adding up. A batch that is repeated after
a stop writes its rows again; a key counts once for each batch.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickflow.functions.time import epoch_second


def slot_of(time: Column, seconds: int = 60) -> Column:
    """Number of the slot of ``seconds`` that a time falls in."""
    return F.floor(epoch_second(time) / F.lit(seconds))


class TimeLog:
    """Rows with the columns ``keys`` and ``values``, stored by ``slot``, which depends on the keys alone."""

    def __init__(self, folder: str, keys: list[str], values: dict[str, str], slot: Column, slot_name: str = "slot") -> None:
        """``values`` maps each value column to how it is put together: sum, min or max."""
        self.folder, self.keys, self.values, self.slot, self.slot_name = folder, keys, values, slot, slot_name

    def _once(self, rows: DataFrame) -> DataFrame:
        # A repeated batch has seen as much as the first time, or more.
        return rows.groupBy(*self.keys, "batch_id").agg(
            *[(F.min(v) if how == "min" else F.max(v)).alias(v) for v, how in self.values.items()]
        )

    def together(self, rows: DataFrame) -> DataFrame:
        """Current values of the keys of stored rows."""
        return self._once(rows).groupBy(*self.keys).agg(*[getattr(F, how)(v).alias(v) for v, how in self.values.items()])

    def append(self, rows: DataFrame, batch_id: int) -> None:
        """Write a batch's rows, one per key."""
        placed = rows.select(
            *self.keys, *self.values, F.lit(batch_id).cast("long").alias("batch_id"), self.slot.alias(self.slot_name)
        )
        # Dealt out by slot, so that not every task writes a file for every slot; a large slot is split.
        placed.hint("rebalance", F.col(self.slot_name)).write.mode("append").partitionBy(self.slot_name).parquet(self.folder)

    def read(self, spark: SparkSession, slots: list | None = None) -> DataFrame:
        """Current values of all keys, or of those in ``slots``."""
        rows = spark.read.parquet(self.folder)
        return self.together(rows if slots is None else rows.where(F.col(self.slot_name).isin(slots)))

    def add(self, rows: DataFrame, batch_id: int) -> tuple[DataFrame, DataFrame]:
        """Write a batch's rows; returns the values of their keys before it and with it."""
        there = self.touched(rows, batch_id)
        if there is None:
            return rows, rows
        # Dealt out once by key, rows need no further shuffle to be put together.
        once = self._once(there.repartition(*self.keys))
        earlier = F.col("batch_id") < batch_id
        both = once.groupBy(*self.keys).agg(
            F.count_if(earlier).alias("_earlier"), F.count_if(~earlier).alias("_now"),
            *[getattr(F, how)(v).alias(v) for v, how in self.values.items()],
            *[getattr(F, how)(F.when(earlier, F.col(v))).alias(f"_before_{v}") for v, how in self.values.items()],
        ).where("_now > 0")
        before = [F.col(f"_before_{v}").alias(v) for v in self.values]
        return both.where("_earlier > 0").select(*self.keys, *before), both.select(*self.keys, *self.values)

    def touched(self, rows: DataFrame, batch_id: int, around: int = 0) -> DataFrame | None:
        """Write a batch's rows; returns all rows up to it in their slots and ``around`` slots before and after.

        Rows have their batch in ``batch_id``. None if the batch has no rows.
        """
        rows = rows.persist()
        try:
            self.append(rows, batch_id)
            # As many slots as the batch touches.
            slots = [row[0] for row in rows.select(self.slot).distinct().collect()]
        finally:
            rows.unpersist()
        if not slots:
            return None
        if around:
            slots = sorted({s + i for s in slots for i in range(-around, around + 1)})
        there = rows.sparkSession.read.parquet(self.folder)
        return there.where(F.col(self.slot_name).isin(slots) & (F.col("batch_id") <= batch_id))
