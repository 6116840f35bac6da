"""Jobs on eight hand-made ticks: boundaries, duplicates, ties, gaps and case."""

from __future__ import annotations

import pytest

from handmade import T0, write_tables
from tickflow.plans import feed, prices, quality, tick_windows, totals

E0 = int(T0.timestamp())


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    return write_tables(spark, str(tmp_path_factory.mktemp("handmade")))


def ends(rows, column="window_end"):
    return [int(r[column].timestamp()) - E0 for r in rows]


def test_filter_by_name(spark, tables):
    rows = quality.filter_ticks_by_name(spark, tables).orderBy("seq").collect()
    assert [r.seq for r in rows] == [0, 2, 3, 5, 6]


def test_apple_counts_fill_empty_windows_with_zero(spark, tables):
    rows = tick_windows.count_apple_ticks_by_window(spark, tables).orderBy("window_end").collect()
    assert ends(rows) == list(range(1, 37))
    expected = [1, 1, 2, 3, 3, 2, 2, 1] + [0] * 4 + [1] * 5 + [0] * 14 + [1] * 5
    assert [r.tick_count for r in rows] == expected
    assert sum(expected) == 5 * 5


def test_apple_record_counts_every_three_seconds(spark, tables):
    rows = tick_windows.count_apple_records_by_window(spark, tables).collect()
    got = sorted((int(r.window_end.timestamp()) - E0, round(r.price, 2), r.record_count) for r in rows)
    assert got == [(3, 100.5, 2), (6, 7.05, 1), (6, 100.5, 1), (15, 101.25, 1), (33, 999.99, 1), (36, 999.99, 1)]


def test_thirty_second_volume(spark, tables):
    rows = tick_windows.window_volume_by_symbol(spark, tables).collect()
    assert len(rows) == 151
    appl = {int(r.window_end.timestamp()) - E0: r.volume_30s for r in rows if r.symbol == "APPL"}
    assert (appl[5], appl[13], appl[32], appl[33], appl[34]) == (25, 125, 116, 106, 101)


def test_window_join_has_five_rows_per_tick_and_ranks_ties(spark, tables):
    joined = tick_windows.join_ticks_to_window_volume(spark, tables)
    assert joined.count() == 40
    top = tick_windows.top_ten_ticks_per_window(spark, tables)
    at5 = sorted(
        (r["rank"], r.seq, r.volume_30s)
        for r in top.collect()
        if int(r.window_end.timestamp()) - E0 == 5
    )
    assert at5 == [(1, 0, 25), (2, 2, 25), (3, 3, 25), (4, 4, 25), (5, 1, 20)]


def test_running_totals_by_exact_name(spark, tables):
    rows = {r.name: (r.total_volume, r["rank"]) for r in totals.running_volume_by_name(spark, tables).collect()}
    assert rows == {"Apple": (126, 1), "Microsoft": (25, 2), "Google": (20, 3), "apple": (7, 4)}


def test_running_message_count(spark, tables):
    rows = feed.running_message_count(spark, tables).orderBy("batch_end").collect()
    assert [(int(r.batch_end.timestamp()) - E0, r.message_count) for r in rows] == [
        (1, 1), (2, 2), (3, 3), (4, 4), (5, 5), (13, 6), (32, 8)
    ]


def test_top_names_per_second_carry_idle_names(spark, tables):
    rows = totals.running_volume_top_ten_per_second(spark, tables).collect()
    by_second = {}
    for r in rows:
        by_second.setdefault(int(r.batch_end.timestamp()) - E0, []).append((r["rank"], r.name, r.total_volume))
    assert sorted(by_second) == list(range(1, 33))
    assert sorted(by_second[20]) == [(1, "Apple", 125), (2, "Microsoft", 25), (3, "Google", 20)]
    assert sorted(by_second[32]) == [
        (1, "Apple", 126), (2, "Microsoft", 25), (3, "Google", 20), (4, "apple", 7)
    ]


def test_first_prices_stored_once(spark, tables):
    view = {r.row_key: r.price for r in prices.store_first_prices(spark, tables).collect()}
    assert view == {"APPL": "100.5", "GOOG": "200.0", "MSFT": "0.1"}


def test_latest_prices_upserted(spark, tables):
    view = {r.row_key: r.price for r in prices.latest_price_upsert(spark, tables).collect()}
    assert view == {"APPL": "999.99", "GOOG": "50.0", "MSFT": "0.1"}
