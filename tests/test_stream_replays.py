"""Replays of stored records through the streaming jobs equal the jobs' table forms."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from conftest import data_dir
from oracle import assert_same_rows, duckdb_frame
from tickflow.operators.positions import position_ranges, unread_messages
from tickflow.plans import feed, tick_windows, totals
from tickflow.plans.sql import load
from tickflow.streaming import jobs, replay


def tables():
    return data_dir("sf0.001")


def same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_restart_totals(spark):
    assert same(
        replay.stream_running_volume_restart(spark, tables()),
        totals.running_volume_by_name(spark, tables()).drop("rank"),
    )


def test_heartbeat_every_second(spark):
    df = replay.stream_zero_count_heartbeat(spark, tables())
    b = df.agg(F.min(F.unix_seconds("window_end")), F.max(F.unix_seconds("window_end")), F.count("*")).first()
    assert b[2] == b[1] - b[0] + 1


def test_join_rows_are_table_rows(spark):
    streamed = replay.stream_window_join_append(spark, tables())
    table = tick_windows.join_recent_ticks_to_symbol_volume(spark, tables())
    assert streamed.count() > 0
    assert streamed.exceptAll(table).count() == 0


def test_repeated_records_however_the_stream_is_split(spark):
    expected = duckdb_frame(load("stream_repeated_record_alerts"), tables())
    for slices in (1, 5):
        found = replay.stream_repeated_record_alerts(spark, tables(), slices)
        assert_same_rows(found.toPandas(), expected)


def test_every_batch_reports_totals_top_ten_and_bad_messages(spark, tmp_path):
    work = str(tmp_path)
    replayed = replay.Replay(spark, tables(), work, slices=3, late=True)
    replayed.run(jobs.start_running_volume, f"{work}/out", f"{work}/checkpoint")
    batches = spark.read.parquet(f"{work}/out/totals")
    top = spark.read.parquet(f"{work}/out/top")
    for batch in range(3):
        now = batches.where(F.col("batch_id") == batch).toPandas().sort_values(["total_volume", "name"], ascending=[False, True])
        shown = top.where(F.col("batch_id") == batch).toPandas().sort_values("rank")
        assert shown["name"].tolist() == now["name"].tolist()[:10] and shown["rank"].tolist() == list(range(1, 11))
    bad = spark.read.parquet(f"{work}/out/quarantine").select("topic", "partition", "offset")
    assert same(bad, feed.quarantine_bad_messages(spark, tables()).select(bad.columns))
    # What has been read is a few ranges, not a row per message.
    assert spark.read.parquet(f"{work}/out/positions/batch_id=2").count() < 100


def test_positions_as_ranges(spark):
    rng = random.Random(2)
    places = [("t", p, rng.choice([0, 99_990, 5_000_000]) + rng.randint(0, 30)) for p in (0, 1) for _ in range(60)]
    schema = "topic string, partition int, offset long"
    first, second = (spark.createDataFrame(part, schema) for part in (places[:80], places[40:]))
    read = position_ranges(first)
    assert sorted(map(tuple, unread_messages(second, read).collect())) == sorted(set(places[40:]) - set(places[:80]))
    assert sorted(map(tuple, unread_messages(first).collect())) == sorted(set(places[:80]))
    ranges = position_ranges(second, read).collect()
    held = [(r.topic, r.partition, o) for r in ranges for o in range(r.first, r.last + 1)]
    assert sorted(held) == sorted(set(places))
    assert len(ranges) == sum((t, p, o - 1) not in set(places) for t, p, o in set(places))


def test_only_records_that_come_again_are_counted_by_window(spark, monkeypatch):
    count, counted = jobs.sliding_counts, []

    def seen(ticks, *how):
        counted.append(ticks.count())
        return count(ticks, *how)

    monkeypatch.setattr(jobs, "sliding_counts", seen)
    alerts = replay.stream_repeated_record_alerts(spark, data_dir("sf0.01"), slices=3).toPandas()
    assert_same_rows(alerts, duckdb_frame(load("stream_repeated_record_alerts"), data_dir("sf0.01")))
    assert 0 < len(alerts) < sum(counted) < feed.decode_tick_messages(spark, data_dir("sf0.01")).count() / 4
