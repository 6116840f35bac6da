"""What tasks hold and streams keep stays small where inputs are large, with the same results."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from handmade import at, message_text
from test_plans import physical_plan
from tickflow.operators import decode, positions, sizing
from tickflow.operators.decode import drop_repeated
from tickflow.operators.windows import second_panes, sliding_sums, sums_between_changes
from tickflow.plans import feed, tick_windows, totals
from tickflow.schema import MESSAGE_KEY, MESSAGE_SCHEMA
from tickflow.sinks.keyed_table import PriceTable
from tickflow.streaming import jobs, replay
from tickflow.streaming.prices import write_prices


def tables():
    return data_dir("sf0.001")


def same(a, b):
    return a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


def test_positions_with_gaps_are_joined_within_their_blocks(spark, monkeypatch):
    joined, across = positions._joined, []

    def counted(ranges, keys):
        if keys == ["topic", "partition"]:
            across.append(ranges.count())
        return joined(ranges, keys)

    monkeypatch.setattr(positions, "_joined", counted)
    gappy = spark.range(0, 300_000, 3).select(F.lit("t").alias("topic"), F.lit(0).alias("partition"), F.col("id").alias("offset"))
    assert positions.position_ranges(gappy).count() == 100_000
    assert across[0] <= 2 * 3


def test_large_hours_are_landed_by_more_tasks(spark, tmp_path):
    landed = feed.land_typed_ticks(spark, tables(), str(tmp_path / "landed"), files_per_hour=1, rows_per_file=300)
    hours = landed.select("arrival_date", "arrival_hour").distinct().count()
    assert len(landed.inputFiles()) > hours
    assert same(landed.drop("arrival_date", "arrival_hour"), feed.decode_tick_messages(spark, tables()))


def test_sums_between_changes_equal_sums_of_windows(spark):
    rows = [(k, t, v) for k, times in {"a": [0, 0, 3, 29, 30, 61, 200], "b": [9, 10, 95]}.items() for v, t in enumerate(times, -2)]
    ticks = spark.createDataFrame([(k, at(t), v) for k, t, v in rows], "symbol string, arrival_ts timestamp, volume long")
    sums = {"volume_30s": F.col("volume")}
    found = sums_between_changes(second_panes(ticks, ["symbol"], "arrival_ts", sums), "symbol", "volume_30s", 30, block_seconds=40)
    assert same(found, sliding_sums(ticks, ["symbol"], sums))


def test_window_join_keeps_only_ticks_of_open_windows(spark, tmp_path):
    work = str(tmp_path)
    replayed = replay.Replay(spark, tables(), work, slices=2)
    replayed.run(jobs.start_window_join, f"{work}/out", f"{work}/checkpoint")
    assert same(jobs.read_window_pairs(spark, f"{work}/out"), replay.stream_window_join_append(spark, tables()))
    kept = spark.read.parquet(f"{work}/out/open/batch_id=1").agg(F.min("arrival_ts"), F.max("arrival_ts")).first()
    assert (kept[1] - kept[0]).total_seconds() <= 91


def test_price_batches_need_no_copies_removed(spark, tmp_path):
    # Made-up records: a bad text that comes in both batches, and a first price that comes hours late.
    bad = ("t", 0, 1, at(5), None, "not a tick", None)
    batches = [
        [bad, bad, ("t", 0, 2, at(9), None, message_text("APPL", "Apple", 2.5, 3, 9), None)],
        [bad, ("t", 0, 3, at(-9000), None, message_text("MSFT", "Microsoft", 1.5, 3, 9), None)],
    ]
    table = PriceTable(spark, str(tmp_path / "prices"))
    table.create()
    for number, rows in enumerate(batches):
        write_prices(spark.createDataFrame(rows, MESSAGE_SCHEMA), table, "w", number, str(tmp_path / "bad"))
    assert {r.row_key: r.price for r in table.view().collect()} == {"APPL": "2.5", "MSFT": "1.5"}
    assert spark.read.parquet(str(tmp_path / "bad")).count() == 1


def test_copies_are_removed_after_the_shuffle_only(spark):
    messages = spark.read.parquet(f"{tables()}/tick_messages.parquet")
    plan = physical_plan(drop_repeated(messages.select("topic", "partition", "offset", "arrival_ts")))
    tree = plan[: plan.index("(1)\n") if "(1)\n" in plan else None].split("\n\n")[0]
    assert tree.count("Exchange") == 1 and "HashAggregate" not in tree[tree.index("Exchange"):]


def test_large_tables_get_more_tasks_to_remove_copies(spark, monkeypatch):
    monkeypatch.setattr(sizing, "ROWS_A_TASK", 50)
    rows = spark.read.parquet(f"{tables()}/tick_messages.parquet").count()
    plan = physical_plan(feed.decode_tick_messages(spark, tables()))
    assert f", {rows // 50})" in plan and rows // 50 > spark.sparkContext.defaultParallelism


def test_ticks_of_large_tables_are_ranked_by_more_tasks(spark, monkeypatch):
    expected = tick_windows.join_recent_ticks_to_symbol_volume(spark, tables()).cache()
    assert expected.count() > 0
    monkeypatch.setattr(sizing, "ROWS_A_TASK", 50)
    found = tick_windows.join_recent_ticks_to_symbol_volume(spark, tables())
    tasks = spark.read.parquet(f"{tables()}/tick_messages.parquet").count() // 50
    assert re.search(rf"hashpartitioning\(symbol#\d+, _sec#\d+L, {tasks}\)", physical_plan(found))
    assert same(found, expected)


@pytest.mark.parametrize(
    "job, fields",
    [
        (tick_windows.join_recent_ticks_to_symbol_volume, {"symbol", "name", "volume"}),
        (tick_windows.count_apple_ticks_by_window, {"name"}),
        (totals.running_volume_by_name, {"name", "volume"}),
    ],
)
def test_only_needed_fields_are_shuffled_to_remove_copies(spark, monkeypatch, job, fields):
    shuffled = []

    def recorded(ticks, source=None):
        shuffled.append(set(ticks.columns))
        return drop_repeated(ticks, source)

    monkeypatch.setattr(decode, "drop_repeated", recorded)
    job(spark, tables())
    assert shuffled == [{*MESSAGE_KEY, "arrival_ts", *fields}]
