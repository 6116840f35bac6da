"""Showing the head of each result or micro-batch, largest totals first."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def sort_emission(df: DataFrame, total_col: str, tie_breakers: Sequence[str] = ()) -> DataFrame:
    """Order an emission by ``total_col`` descending, ties broken by ``tie_breakers`` ascending."""
    order: list[Column] = [F.col(total_col).desc()] + [F.col(c).asc() for c in tie_breakers]
    return df.orderBy(*order)


def preview(df: DataFrame, rows: int = 10) -> None:
    """Print the first ``rows`` rows of a table result."""
    df.show(rows, truncate=False)


def start_console_preview(df: DataFrame, rows: int = 10, mode: str = "update", trigger: str = "1 second"):
    """Print the first ``rows`` rows of every micro-batch of a streaming result."""
    return (
        df.writeStream.format("console")
        .outputMode(mode)
        .option("numRows", rows)
        .option("truncate", "false")
        .trigger(processingTime=trigger)
        .start()
    )


def ranked_head(df: DataFrame, total_col: str, tie_breakers: Sequence[str] = (), rows: int = 10) -> DataFrame:
    """The ``rows`` largest totals, numbered from 1 in ``rank``."""
    head = sort_emission(df, total_col, tie_breakers).limit(rows)
    order = Window.orderBy(F.col(total_col).desc(), *[F.col(c).asc() for c in tie_breakers])
    return head.select(F.row_number().over(order).alias("rank"), *df.columns)
