"""A keyed price table stored as a log of timestamped cells.

The table behaves like a wide-column store's single cell per row key: each
write appends cells, and reading resolves each key's cells in order.

* ``put`` sets the cell (a null price removes it).
* ``put_if_absent`` sets the cell only if it is absent at that point.

The cells that a table was created with come before all others, whatever their
times; the rest are ordered by (cell_ts, position, writer, batch), where the
position of the message that set a cell tells cells of the same time apart. Writes append to
``cells/writer=<w>/batch=<b>`` the cells that the folder lacks, so replaying a
batch completes it or adds nothing, and no file is ever removed; independent
writers never touch each other's files. Concurrent first-wins writers may
both append a cell for the same key; the read resolves them to one price.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from tickflow.sources.storage import write_missing

POSITION = "struct<topic:string,partition:int,offset:bigint>"
INITIAL_WRITER = "initial"
PUT = "put"
PUT_IF_ABSENT = "put_if_absent"

# What a key's cells are replayed by.
ORDER = ("written_later", "cell_ts", "position", "writer", "batch")


class PriceTable:
    """Keyed table (row_key -> price text) under ``path``."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self.cells_path = f"{self.path}/cells"

    # -- storage -----------------------------------------------------------

    def exists(self) -> bool:
        try:
            self.spark.read.parquet(self.cells_path).limit(1).count()
            return True
        except AnalysisException:
            return False

    def create(self, initial: DataFrame | None = None) -> None:
        """Create the table, optionally from (row_key, price, cell_ts) rows, if it is missing."""
        if self.exists():
            return
        if initial is None:
            initial = self.spark.createDataFrame([], "row_key string, price string, cell_ts timestamp")
        self._write(initial.withColumn("op", F.lit(PUT)), INITIAL_WRITER, 0)

    def _write(self, cells: DataFrame, writer: str, batch: int) -> None:
        if "position" not in cells.columns:
            cells = cells.withColumn("position", F.lit(None).cast(POSITION))
        write_missing(cells.select("row_key", "price", "cell_ts", "position", "op"), f"{self.cells_path}/writer={writer}/batch={batch}")

    def cells(self) -> DataFrame:
        return self.spark.read.parquet(self.cells_path)

    # -- reading -----------------------------------------------------------

    def view(self) -> DataFrame:
        """One row per row key with its current price (null when the cell is absent)."""
        return resolve_cells(self.cells())

    # -- writing -----------------------------------------------------------

    def insert_if_absent(self, candidates: DataFrame, writer: str, batch: int) -> None:
        """Insert (row_key, price, cell_ts and, if known, position) where the key has no price, one cell per key.

        Keys that already hold a price are skipped before writing.
        """
        present = self.view().where(F.col("price").isNotNull())
        fresh = candidates.join(present.select("row_key"), "row_key", "left_anti")
        self._write(fresh.withColumn("op", F.lit(PUT_IF_ABSENT)), writer, batch)

    def upsert(self, updates: DataFrame, writer: str, batch: int) -> None:
        """Set (row_key, price, cell_ts and, if known, position) for each key, inserting missing keys."""
        self._write(updates.withColumn("op", F.lit(PUT)), writer, batch)


def resolve_cells(cells: DataFrame) -> DataFrame:
    """Replay each key's cells in order: the last put wins, unless its price is null,
    in which case the first non-null put_if_absent after it wins."""
    cells = cells.withColumn("written_later", F.col("writer") != INITIAL_WRITER)
    order = [F.col(c) for c in ORDER]
    last_put = cells.groupBy("row_key").agg(
        F.max(F.when(F.col("op") == F.lit(PUT), F.struct(*order, F.col("price")))).alias("_lp")
    )
    after = cells.join(last_put, "row_key").where(
        (F.col("op") == F.lit(PUT_IF_ABSENT))
        & F.col("price").isNotNull()
        & (F.col("_lp").isNull() | (F.struct(*order) > F.struct(*[f"_lp.{c}" for c in ORDER])))
    )
    first_insert = after.groupBy("row_key").agg(F.min(F.struct(*order, F.col("price"))).alias("_fi"))
    return last_put.join(first_insert, "row_key", "left").select(
        "row_key", F.coalesce(F.col("_lp.price"), F.col("_fi.price")).alias("price")
    )
