"""Landing typed ticks: same rows as decoding, partitioned by arrival hour, rerun-safe."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from conftest import data_dir
from tickflow.plans import feed
from tickflow.sources.storage import write_missing


def test_landing_twice_leaves_the_same_rows(spark, tmp_path):
    tables = data_dir("sf0.01")
    out = os.path.join(str(tmp_path), "landed")
    first = feed.land_typed_ticks(spark, tables, output_dir=out)
    n = first.count()
    again = feed.land_typed_ticks(spark, tables, output_dir=out)
    decoded = feed.decode_tick_messages(spark, tables)
    assert again.count() == n == decoded.count()
    assert again.drop("arrival_date", "arrival_hour").exceptAll(decoded).count() == 0
    wrong_hour = again.where(F.hour(F.col("arrival_ts")) != F.col("arrival_hour"))
    assert wrong_hour.count() == 0
    quarantine = spark.read.parquet(os.path.join(out, "quarantine"))
    assert quarantine.count() == feed.quarantine_bad_messages(spark, tables).count()


def test_only_the_hours_at_hand_are_read_back(spark, tmp_path):
    """Files of other hours are never opened, so broken ones do no harm."""
    path = str(tmp_path / "hours")
    rows = spark.createDataFrame([(1, "a"), (2, "b")], "hour int, v string")
    write_missing(rows, path, ["hour", "v"], ("hour",))
    for file in (tmp_path / "hours" / "hour=2").glob("*.parquet"):
        file.write_bytes(b"made up: not a Parquet file")
    for crc in (tmp_path / "hours" / "hour=2").glob(".*.crc"):
        crc.unlink()
    write_missing(rows.where("hour = 1"), path, ["hour", "v"], ("hour",))
    assert spark.read.schema("v string, hour int").parquet(path).where("hour = 1").count() == 1
