"""The keyed price table: first write wins, upserts, replays and concurrent writers."""

from __future__ import annotations

import os
from datetime import datetime, timedelta

import pytest

from tickflow.sinks.keyed_table import PriceTable

T = datetime(2025, 3, 4, 14, 30)


def rows(spark, data):
    return spark.createDataFrame(
        [(k, p, T + timedelta(seconds=s)) for k, p, s in data], "row_key string, price string, cell_ts timestamp"
    )


@pytest.fixture()
def table(spark, tmp_path):
    t = PriceTable(spark, os.path.join(str(tmp_path), "prices"))
    # Made-up cells: a price, an empty text, an absent (null) cell.
    t.create(rows(spark, [("APPL", "21.99", -100), ("MSFT", "", -100), ("DMME", None, -100)]))
    return t


def view(t):
    return {r.row_key: r.price for r in t.view().collect()}


def test_create_is_idempotent(spark, table):
    table.create(rows(spark, [("APPL", "1.0", 0)]))
    assert view(table) == {"APPL": "21.99", "MSFT": "", "DMME": None}


def test_insert_only_where_absent(spark, table):
    table.insert_if_absent(rows(spark, [("APPL", "1.0", 1), ("MSFT", "2.0", 1), ("DMME", "3.0", 1), ("GOOG", "4.0", 1)]), "w", 0)
    assert view(table) == {"APPL": "21.99", "MSFT": "", "DMME": "3.0", "GOOG": "4.0"}


def test_initial_cells_come_before_the_feed_whatever_their_times(spark, tmp_path):
    table = PriceTable(spark, os.path.join(str(tmp_path), "prices"))
    table.create(rows(spark, [("APPL", "1.0", 9000), ("GOOG", None, 9000)]))
    table.insert_if_absent(rows(spark, [("GOOG", "200.0", 1)]), "first", 0)
    table.upsert(rows(spark, [("APPL", "999.99", 1)]), "latest", 0)
    assert view(table) == {"APPL": "999.99", "GOOG": "200.0"}


def test_later_batches_do_not_overwrite(spark, table):
    table.insert_if_absent(rows(spark, [("GOOG", "4.0", 1)]), "w", 0)
    table.insert_if_absent(rows(spark, [("GOOG", "5.0", 2)]), "w", 1)
    assert view(table)["GOOG"] == "4.0"


def test_replaying_a_batch_changes_nothing(spark, table):
    batch = rows(spark, [("GOOG", "4.0", 1)])
    table.insert_if_absent(batch, "w", 0)
    before = table.cells().count()
    table.insert_if_absent(batch, "w", 0)
    assert table.cells().count() == before
    assert view(table)["GOOG"] == "4.0"


def test_concurrent_writers_keep_one_price(spark, table):
    # Both writers saw the key absent and wrote; the earlier cell wins for every reader.
    table.insert_if_absent(rows(spark, [("GOOG", "5.0", 2)]), "a", 0)
    table._write(rows(spark, [("GOOG", "4.0", 1)]).selectExpr("*", "'put_if_absent' AS op"), "b", 0)
    result = table.view().where("row_key = 'GOOG'").collect()
    assert [r.price for r in result] == ["4.0"]


def test_upsert_last_wins_and_inserts(spark, table):
    table.upsert(rows(spark, [("APPL", "30.0", 1), ("NEW", "1.5", 1)]), "u", 0)
    table.upsert(rows(spark, [("APPL", "31.0", 2)]), "u", 1)
    assert view(table) == {"APPL": "31.0", "MSFT": "", "DMME": None, "NEW": "1.5"}
    table.upsert(rows(spark, [("APPL", "31.0", 2)]), "u", 1)
    assert view(table)["APPL"] == "31.0"


def test_insert_after_cell_removed(spark, table):
    table.upsert(rows(spark, [("APPL", None, 1)]), "u", 0)
    table.insert_if_absent(rows(spark, [("APPL", "9.0", 2)]), "w", 0)
    assert view(table)["APPL"] == "9.0"


def test_concurrent_first_price_writers_agree_with_one_writer(spark):
    from conftest import data_dir
    from tickflow.plans import prices

    tables = data_dir("sf0.001")
    together = prices.store_first_prices_concurrent_writers(spark, tables, writers=3)
    alone = prices.store_first_prices(spark, tables)
    assert together.groupBy("row_key").count().where("count > 1").count() == 0
    assert together.exceptAll(alone).count() == 0 and alone.exceptAll(together).count() == 0


@pytest.mark.parametrize("job", ["store_first_prices", "latest_price_upsert"])
def test_batch_and_stream_writers_agree_and_rerun_adds_nothing(spark, tmp_path, job):
    from conftest import data_dir
    from tickflow.plans import prices

    tables = data_dir("sf0.001")
    run = getattr(prices, job)
    path = os.path.join(str(tmp_path), "t")
    batch = sorted(map(tuple, run(spark, tables, table_path=path).collect()))
    cells = PriceTable(spark, path).cells().count()
    again = sorted(map(tuple, run(spark, tables, table_path=path).collect()))
    assert PriceTable(spark, path).cells().count() == cells
    streamed = run(spark, tables, table_path=os.path.join(str(tmp_path), "s"), stream=True)
    assert batch == again == sorted(map(tuple, streamed.collect()))
