"""Size checks before broadcasting a join side or dealing out rows to tasks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Rows of a dimension table that may be shipped to every task.
MAX_BROADCAST_ROWS = 2_000_000

# Rows that one task holds to compare, sort or join them.
ROWS_A_TASK = 250_000


def tasks_for(source: DataFrame) -> int | None:
    """How many tasks the rows of a large table need; None where one round of the session's cores will do.

    Counting a stored Parquet table reads none of its columns.
    """
    tasks = source.count() // ROWS_A_TASK
    return tasks if tasks > source.sparkSession.sparkContext.defaultParallelism else None


def broadcast_if_small(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Mark ``df`` for broadcast when it has at most ``max_rows`` rows.

    Beyond the bound the side stays a shuffled join input; adaptive query
    execution then splits skewed partitions of the other side.
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df
