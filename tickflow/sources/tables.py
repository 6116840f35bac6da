"""Readers for the feed's stored tables.

Every table is one Parquet dataset named ``<name>.parquet`` under a tables
folder. Readers return plain DataFrames so that Catalyst prunes columns and
pushes filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one stored table of the feed."""
    return spark.read.parquet(table_path(tables_dir, name))


def tick_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw topic records: topic, partition, offset, arrival_ts, msg_key, value, headers."""
    return read_table(spark, tables_dir, "tick_messages")


def tick_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed ticks landed from files: seq, arrival_ts, the seven tick fields, source_file."""
    return read_table(spark, tables_dir, "tick_files")


def listings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listed symbols with their company names."""
    return read_table(spark, tables_dir, "listings")


def price_cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The keyed price table as it stands before a run: row_key, price, cell_ts."""
    return read_table(spark, tables_dir, "price_cells")


def group_offsets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Consumer-group offset commit log."""
    return read_table(spark, tables_dir, "group_offsets")


def stream_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read a stored table as a file stream (new files of the table arrive as new batches).

    A table stored as a folder of files is watched as that folder; a table
    stored as one file is watched through its parent folder with a file-name
    filter, since a file stream needs a folder.
    """
    batch = read_table(spark, tables_dir, name)
    path = table_path(tables_dir, name)
    files = batch.inputFiles()
    single_file = len(files) == 1 and files[0].rstrip("/").endswith(f"/{name}.parquet")
    reader = spark.readStream.schema(batch.schema)
    if single_file:
        return reader.option("pathGlobFilter", f"{name}.parquet").parquet(tables_dir)
    return reader.parquet(path)
