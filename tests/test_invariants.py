"""Laws the jobs obey on the full test tables, and lateness handling in streams."""

from __future__ import annotations

import os
import time
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from handmade import T0, message_text
from tickflow.operators.offsets import partition_ends
from tickflow.plans import feed, offsets, tick_windows, totals
from tickflow.plans.inputs import decoded_ticks
from tickflow.streaming.jobs import decoded_stream, run_available, windowed_name_count_stream
from tickflow.streaming.sources import folder_message_stream


def test_join_has_five_rows_per_tick(spark):
    tables = data_dir("sf0.01")
    joined = tick_windows.join_ticks_to_window_volume(spark, tables)
    per_tick = joined.groupBy("seq").count()
    assert per_tick.where("count != 5").count() == 0
    kept = spark.read.parquet(f"{tables}/tick_files.parquet").where("symbol IS NOT NULL AND volume IS NOT NULL")
    assert per_tick.count() == kept.count()


def test_apple_counts_sum_to_five_per_tick(spark):
    tables = data_dir("sf0.01")
    counts = tick_windows.count_apple_ticks_by_window(spark, tables)
    apple = decoded_ticks(spark, tables).where(F.col("name") == "Apple").count()
    assert counts.agg(F.sum("tick_count")).first()[0] == 5 * apple


def test_totals_sum_to_all_volume(spark):
    tables = data_dir("sf0.01")
    total = totals.running_volume_by_name(spark, tables).agg(F.sum("total_volume")).first()[0]
    assert total == decoded_ticks(spark, tables).agg(F.sum("volume")).first()[0]


def test_running_count_never_decreases_and_ends_at_all_messages(spark):
    tables = data_dir("sf0.01")
    rows = [r.message_count for r in feed.running_message_count(spark, tables).orderBy("batch_end").collect()]
    assert rows == sorted(rows)
    assert rows[-1] == feed.drop_repeated_messages(spark, tables).count()


def test_validate_law(spark):
    for row in feed.validate_tick_messages(spark, data_dir("odd")).collect():
        assert row.good_count + row.bad_count == row.message_count <= row.row_count


def test_top_names_never_decrease(spark):
    rows = totals.running_volume_top_ten_per_second(spark, data_dir("sf0.01"))
    best = {}
    for r in rows.orderBy("batch_end").collect():
        assert r.total_volume >= best.get(r.name, 0)
        best[r.name] = r.total_volume


def test_resuming_after_commit_reads_nothing_old(spark, tmp_path):
    tables = data_dir("sf0.01")
    commits = offsets.commit_group_offsets(spark, tables, workdir=str(tmp_path))
    ends = partition_ends(spark.read.parquet(f"{tables}/tick_messages.parquet"))
    joined = commits.join(ends, ["topic", "partition"])
    assert joined.count() > 0
    assert joined.where(F.col("committed_offset") < F.col("end_offset")).count() == 0


@pytest.mark.parametrize("delay,expected", [("5 seconds", [1, 1, 1, 1, 1]), ("30 seconds", [1, 2, 2, 2, 2, 1])])
def test_late_tick_dropped_or_counted_by_watermark(spark, tmp_path, delay, expected):
    # Made-up Apple ticks arriving in five files at 0, 20, 21, 1 and 60 seconds.
    folder = os.path.join(str(tmp_path), "topic")
    for i, second in enumerate([0, 20, 21, 1, 60]):
        row = ("t", 0, i, T0 + timedelta(seconds=second), None, message_text("APPL", "Apple", 1.0, 1, 0), None)
        spark.createDataFrame(
            [row],
            "topic string, partition int, offset bigint, arrival_ts timestamp, msg_key string, "
            "value string, headers array<struct<key:string,value:string>>",
        ).coalesce(1).write.mode("append").parquet(folder)
        time.sleep(1.1)
    ticks = decoded_stream(folder_message_stream(spark, folder, max_files_per_trigger=1), delay)
    counts = windowed_name_count_stream(ticks.withColumn("is_match", F.col("name") == "Apple"))
    out = os.path.join(str(tmp_path), "out")

    def write(batch, batch_id):
        batch.select(F.col("window.end").alias("window_end"), "tick_count").write.mode("append").parquet(out)

    run_available(counts, write, os.path.join(str(tmp_path), "ck"), "append")
    got = {
        int(r.window_end.timestamp() - T0.timestamp()): r.tick_count
        for r in spark.read.parquet(out).collect()
    }
    assert [got.get(e) for e in range(1, len(expected) + 1)] == expected
    if delay == "5 seconds":
        assert 6 not in got
