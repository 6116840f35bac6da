"""First and latest prices per symbol, and the keyed price table they feed."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickflow.functions.text import float_text
from tickflow.sinks.keyed_table import PriceTable
from tickflow.sources import tables
from tickflow.sources.storage import input_fingerprint, run_dir
from tickflow.streaming.prices import start_price_writer, write_prices


def first_price_per_symbol(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each symbol's first landed price by arrival (ties to the least seq), as a float and as text."""
    ticks = tables.tick_files(spark, tables_dir).where(
        F.col("symbol").isNotNull() & F.col("price").isNotNull()
    )
    first = ticks.groupBy("symbol").agg(F.min(F.struct("arrival_ts", "seq", "price")).alias("_t"))
    return first.select(
        "symbol",
        F.col("_t.seq").alias("seq"),
        F.col("_t.arrival_ts").alias("arrival_ts"),
        F.col("_t.price").alias("price"),
        float_text(F.col("_t.price")).alias("price_text"),
    )


def _open_table(spark: SparkSession, tables_dir: str, table_path: str | None) -> PriceTable:
    table = PriceTable(spark, table_path or run_dir(spark, "price-table"))
    table.create(tables.price_cells(spark, tables_dir).select("row_key", "price", "cell_ts"))
    return table


def _writer_id(job: str, checkpoint: str) -> str:
    return f"{job}-{hashlib.sha1(checkpoint.encode()).hexdigest()[:10]}"


def _run_writer(
    spark: SparkSession, tables_dir: str, table: PriceTable, job: str, latest: bool
):
    checkpoint = f"{table.path}/_checkpoints/{job}"
    messages = tables.stream_table(spark, tables_dir, "tick_messages")
    return start_price_writer(
        messages,
        table,
        _writer_id(job, checkpoint),
        checkpoint,
        f"{table.path}/_quarantine/{job}",
        latest=latest,
        available_now=True,
    )


def _write_from_table(spark: SparkSession, tables_dir: str, table: PriceTable, job: str, latest: bool) -> None:
    """One batch over the stored records, recorded under a fingerprint of the input files.

    The same input always maps to the same (writer, batch) folder: a rerun
    adds nothing, and a restart after a crash part-way writes what is missing.
    """
    messages = tables.tick_messages(spark, tables_dir)
    writer = f"{job}-{input_fingerprint(messages)}"
    write_prices(messages, table, writer, 0, f"{table.path}/_quarantine/{job}-records", latest)


def store_first_prices(
    spark: SparkSession, tables_dir: str, table_path: str | None = None, stream: bool = False
) -> DataFrame:
    """Write each symbol's first price into the keyed table only where it has no price yet.

    Creates the table from ``price_cells`` if it is missing and returns the
    whole table afterwards. Bad messages go to the table's quarantine
    folder. By default the stored records are processed as one recorded
    batch; ``stream`` runs the checkpointed streaming writer instead, as on
    a live feed.
    """
    table = _open_table(spark, tables_dir, table_path)
    if stream:
        _run_writer(spark, tables_dir, table, "first-price-store", latest=False).awaitTermination()
    else:
        _write_from_table(spark, tables_dir, table, "first-price-store", latest=False)
    return table.view()


def latest_price_upsert(
    spark: SparkSession, tables_dir: str, table_path: str | None = None, stream: bool = False
) -> DataFrame:
    """Merge the feed into the keyed table so each traded symbol holds its latest price.

    Like ``store_first_prices``: one recorded batch over the stored records
    by default, the checkpointed streaming writer with ``stream``.
    """
    table = _open_table(spark, tables_dir, table_path)
    if stream:
        _run_writer(spark, tables_dir, table, "latest-price-upsert", latest=True).awaitTermination()
    else:
        _write_from_table(spark, tables_dir, table, "latest-price-upsert", latest=True)
    return table.view()


def store_first_prices_concurrent_writers(
    spark: SparkSession, tables_dir: str, table_path: str | None = None, writers: int = 3
) -> DataFrame:
    """Run several first-price writers into one keyed table at the same time.

    Every writer streams the whole feed with its own checkpoint; each symbol
    still ends with exactly one price, the first seen.
    """
    table = _open_table(spark, tables_dir, table_path)
    queries = [
        _run_writer(spark, tables_dir, table, f"first-price-store-{i}", latest=False)
        for i in range(writers)
    ]
    for query in queries:
        query.awaitTermination()
    return table.view()
