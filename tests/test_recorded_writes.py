"""Repeated, continued and grown inputs: written tables lack nothing and hold nothing twice."""

from __future__ import annotations

import os

import pytest

from handmade import at, message_text, write_tables
from tickflow.plans import feed, prices
from tickflow.sources.storage import write_missing

# Made-up records that arrive after the hand-made ones: a tick equal in price to an earlier one, and a bad text.
LATER = [
    ("t", 0, 8, at(40), None, message_text("APPL", "Apple", 100.5, 3, 39), None),
    ("t", 0, 9, at(41), None, "not a tick", None),
]


@pytest.fixture(scope="module")
def inputs(spark, tmp_path_factory):
    """The same records before and after two more came."""
    folder = tmp_path_factory.mktemp("grown")
    return write_tables(spark, str(folder / "before")), write_tables(spark, str(folder / "after"), LATER)


def test_landing_adds_only_new_records(spark, inputs, tmp_path):
    before, after = inputs
    out = str(tmp_path / "landed")
    counts = [feed.land_typed_ticks(spark, tables, out).count() for tables in (before, before, after, after)]
    assert counts == [8, 8, 9, 9]
    assert spark.read.parquet(os.path.join(out, "quarantine")).count() == 1


def test_prices_follow_a_grown_input(spark, inputs, tmp_path):
    before, after = inputs
    table = str(tmp_path / "prices")
    price = lambda tables: {r.row_key: r.price for r in prices.latest_price_upsert(spark, tables, table).collect()}["APPL"]
    assert [price(before), price(before), price(after)] == ["999.99", "999.99", "100.5"]


@pytest.mark.parametrize("offset", [20, 21, 22])
def test_the_later_position_wins_among_equal_times(spark, inputs, tmp_path, offset):
    """Whatever the input files are, a tick with the same arrival time and a higher offset is the latest."""
    before, _ = inputs
    later = [("t", 0, offset, at(31.5), None, message_text("APPL", "Apple", 1.25, 3, 39), None)]
    after, table = write_tables(spark, str(tmp_path / "after"), later), str(tmp_path / "prices")
    prices.latest_price_upsert(spark, before, table)
    assert {r.row_key: r.price for r in prices.latest_price_upsert(spark, after, table).collect()}["APPL"] == "1.25"


def test_a_write_that_stopped_part_way_is_completed(spark, tmp_path):
    rows = spark.createDataFrame([(1, None), (2, "b"), (None, "c")], "k int, v string")
    path = str(tmp_path / "rows")
    rows.where("k = 1").write.parquet(path)
    for _ in range(2):
        write_missing(rows, path)
        assert spark.read.parquet(path).exceptAll(rows).isEmpty()
        assert spark.read.parquet(path).count() == 3
