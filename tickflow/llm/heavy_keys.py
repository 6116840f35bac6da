"""Joins in which one key may hold a large part of all rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def join_counted(
    rows: DataFrame, table: DataFrame, keys: list[str], count: str, heavy_rows: int, how: str = "inner"
) -> DataFrame:
    """Join ``rows`` with ``table``, which has unique keys and says in ``count`` how many rows each key meets.

    Keys that meet more than ``heavy_rows`` rows are sent to all tasks, so
    their rows stay where they are. There is one such key at most for every
    ``heavy_rows`` rows, which keeps them few. ``table`` should be materialised.
    """
    heavy = table.where(F.col(count) > heavy_rows)
    if heavy.isEmpty():
        return rows.join(table, keys, how)
    rest = rows.join(F.broadcast(heavy.select(*keys)), keys, "left_anti")
    rest = rest.join(table.where(F.col(count) <= heavy_rows), keys, how)
    return rows.join(F.broadcast(heavy), keys).unionByName(rest)
