"""Streaming jobs equal their table forms, and resume from checkpoints without loss or doubling.

Each test feeds the stored topic records into a folder in arrival-time
slices; slices that are there when a query starts may share a micro-batch.
"""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from tickflow.operators.joins import window_sum_join
from tickflow.operators.ranking import top_k_per_group
from tickflow.operators.windows import sliding_counts, sliding_sums
from tickflow.plans import totals
from tickflow.plans.inputs import decoded_ticks
from tickflow.streaming import jobs
from tickflow.streaming.sources import folder_message_stream


class Feed:
    """The topic records of a table set, appended to a folder one slice at a time."""

    def __init__(self, spark, tables, folder, slices=4):
        self.spark = spark
        self.messages = spark.read.parquet(os.path.join(tables, "tick_messages.parquet"))
        self.folder = folder
        b = self.messages.agg(F.min(F.unix_micros("arrival_ts")), F.max(F.unix_micros("arrival_ts"))).first()
        lo, hi = b[0], b[1] + 1
        step = -(-(hi - lo) // slices)
        self.ranges = [(a, min(a + step, hi)) for a in range(lo, hi, step)]

    def append(self, start, stop=None):
        micros = F.unix_micros("arrival_ts")
        for lo, hi in self.ranges[start:stop]:
            self.messages.where((micros >= lo) & (micros < hi)).write.mode("append").parquet(self.folder)
        return self.ranges[start:stop]

    def stream(self):
        return folder_message_stream(self.spark, self.folder)


def same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_running_volume_survives_restart(spark, tmp_path, scale):
    tables, work = data_dir(scale), str(tmp_path)
    feed = Feed(spark, tables, os.path.join(work, "topic"))
    out, ck = os.path.join(work, "out"), os.path.join(work, "ck")
    feed.append(0, 2)
    jobs.start_running_volume(feed.stream(), out, ck, available_now=True).awaitTermination()
    halfway = jobs.read_running_volume(spark, out).agg(F.sum("total_volume")).first()[0]
    feed.append(2)
    jobs.start_running_volume(feed.stream(), out, ck, available_now=True).awaitTermination()
    table = totals.running_volume_by_name(spark, tables).drop("rank")
    assert 0 < halfway < table.agg(F.sum("total_volume")).first()[0]
    assert same(jobs.read_running_volume(spark, out), table)


def test_sliding_volume_stream_equals_table(spark, tmp_path):
    tables, work = data_dir("sf0.01"), str(tmp_path)
    feed = Feed(spark, tables, os.path.join(work, "topic"))
    feed.append(0)
    out = os.path.join(work, "out")
    jobs.start_window_volume(feed.stream(), out, os.path.join(work, "ck"), available_now=True).awaitTermination()
    table = sliding_sums(decoded_ticks(spark, tables), ["symbol"], {"volume_30s": F.col("volume")}, "arrival_ts", 30, 1)
    assert same(jobs.read_window_volume(spark, out).select("symbol", "window_end", "volume_30s"), table)


def test_messages_hours_late_count_once(spark, tmp_path):
    work = str(tmp_path)
    late = F.when(F.col("offset") % 2 == 0, F.col("arrival_ts") - F.expr("INTERVAL 3 HOURS")).otherwise(F.col("arrival_ts"))
    messages = spark.read.parquet(os.path.join(data_dir("sf0.001"), "tick_messages.parquet")).withColumn("arrival_ts", late)
    messages.write.parquet(os.path.join(work, "tick_messages.parquet"))
    feed = Feed(spark, work, os.path.join(work, "topic"), slices=2)
    # The early half comes last, and then once more.
    for start, stop in ((1, 2), (0, 1), (0, 1)):
        feed.append(start, stop)
        for name, start_job in (("totals", jobs.start_running_volume), ("windows", jobs.start_window_volume)):
            start_job(feed.stream(), f"{work}/{name}", f"{work}/{name}-ck", available_now=True).awaitTermination()
    assert same(jobs.read_running_volume(spark, f"{work}/totals"), totals.running_volume_by_name(spark, work).drop("rank"))
    table = sliding_sums(decoded_ticks(spark, work), ["symbol"], {"volume_30s": F.col("volume")}, "arrival_ts", 30, 1)
    assert same(jobs.read_window_volume(spark, f"{work}/windows").select("symbol", "window_end", "volume_30s"), table)


def test_watermarked_counts_equal_table_for_closed_windows(spark, tmp_path):
    tables, work = data_dir("sf0.01"), str(tmp_path)
    feed = Feed(spark, tables, os.path.join(work, "topic"))
    feed.append(0)
    out = os.path.join(work, "out")
    jobs.start_watermarked_count(feed.stream(), out, os.path.join(work, "ck"), available_now=True).awaitTermination()
    streamed = jobs.read_window_counts(spark, out)
    ticks = decoded_ticks(spark, tables).withColumn("hit", (F.col("name") == "Apple").cast("long"))
    table = sliding_sums(ticks, [], {"tick_count": F.col("hit")}, "arrival_ts", 5, 1)
    assert streamed.count() > 0
    assert same(streamed, table.join(streamed.select("window_end"), "window_end", "left_semi"))


def test_heartbeat_reports_every_second(spark, tmp_path):
    tables, work = data_dir("sf0.01"), str(tmp_path)
    feed = Feed(spark, tables, os.path.join(work, "topic"))
    pulses = os.path.join(work, "pulses")
    for lo, hi in feed.append(0):
        # One made-up pulse per whole second of the slice.
        spark.range(-(-lo // 10**6), -(-hi // 10**6)).select(
            F.timestamp_seconds("id").alias("arrival_ts")
        ).write.mode("append").parquet(pulses)
    heartbeat = spark.readStream.schema("arrival_ts timestamp").parquet(pulses)
    out = os.path.join(work, "out")
    jobs.start_heartbeat_count(feed.stream(), heartbeat, out, os.path.join(work, "ck"), available_now=True).awaitTermination()
    streamed = jobs.read_window_counts(spark, out)
    ends = streamed.agg(F.min(F.unix_seconds("window_end")), F.max(F.unix_seconds("window_end")), F.count("*")).first()
    assert ends[2] == ends[1] - ends[0] + 1
    apple = decoded_ticks(spark, tables).where(F.col("name") == "Apple")
    counted = sliding_counts(apple, [], "arrival_ts", 5, 1).withColumnRenamed("tick_count", "expected")
    joined = streamed.join(counted, "window_end", "left")
    assert joined.where(F.col("tick_count") != F.coalesce("expected", F.lit(0))).count() == 0
    assert streamed.where("tick_count = 0").count() > 0


def test_stream_join_equals_table_for_emitted_windows(spark, tmp_path):
    tables, work = data_dir("sf0.01"), str(tmp_path)
    feed = Feed(spark, tables, os.path.join(work, "topic"))
    feed.append(0)
    out = os.path.join(work, "out")
    jobs.start_window_join(feed.stream(), out, os.path.join(work, "ck"), available_now=True).awaitTermination()
    streamed = jobs.read_window_pairs(spark, out)
    pairs = window_sum_join(decoded_ticks(spark, tables), ["topic", "partition", "offset", "name"])
    order = [F.col("volume_30s").desc(), F.col("symbol"), F.col("topic"), F.col("partition"), F.col("offset")]
    table = top_k_per_group(pairs, ["window_end"], order, 10).select(streamed.columns)
    emitted = streamed.select("window_end").distinct()
    assert emitted.count() > 0
    assert same(streamed, table.join(emitted, "window_end", "left_semi"))


def test_running_message_count_stream_counts_every_record(spark, tmp_path):
    tables, work = data_dir("sf0.001"), str(tmp_path)
    feed = Feed(spark, tables, os.path.join(work, "topic"))
    out, ck = os.path.join(work, "out"), os.path.join(work, "ck")
    feed.append(0, 2)
    jobs.start_running_message_count(feed.stream(), out, ck, available_now=True).awaitTermination()
    feed.append(2)
    jobs.start_running_message_count(feed.stream(), out, ck, available_now=True).awaitTermination()
    raw = spark.read.parquet(os.path.join(tables, "tick_messages.parquet")).count()
    assert jobs.read_running_message_count(spark, out).first().message_count == raw


def test_named_projections(spark):
    from tickflow.operators.projections import project_ticks

    ticks = spark.read.parquet(os.path.join(data_dir("sf0.001"), "tick_files.parquet"))
    assert project_ticks(ticks, "symbol_price", keep=("arrival_ts",)).columns == ["arrival_ts", "symbol", "price"]


def test_jobs_without_copy_state_on_copy_free_input(spark, tmp_path):
    """On a source without copies (like Kafka), skipping copy state changes nothing."""
    from handmade import write_tables

    tables = write_tables(spark, os.path.join(str(tmp_path), "tables"))
    results = []
    for copies in (True, False):
        work = os.path.join(str(tmp_path), f"run-{copies}")
        feed = Feed(spark, tables, os.path.join(work, "topic"), slices=2)
        feed.append(0)
        out = os.path.join(work, "out")
        jobs.start_watermarked_count(
            feed.stream(), out, os.path.join(work, "ck"), lateness="5 seconds", copies=copies, available_now=True
        ).awaitTermination()
        results.append(sorted(map(tuple, jobs.read_window_counts(spark, out).collect())))
    assert results[0] == results[1] and results[0]
