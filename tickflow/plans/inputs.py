"""Inputs shared by the jobs: decoded ticks and typed tick files."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tickflow.operators.decode import good_ticks
from tickflow.schema import TICK_FIELDS
from tickflow.sources import tables


def decoded_ticks(spark: SparkSession, tables_dir: str, fields: Sequence[str] = TICK_FIELDS) -> DataFrame:
    """Good ticks of the raw topic records with their position, arrival and ``fields``, one row per message."""
    return good_ticks(tables.tick_messages(spark, tables_dir), fields=fields)


def landed_ticks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed ticks landed from files."""
    return tables.tick_files(spark, tables_dir)
