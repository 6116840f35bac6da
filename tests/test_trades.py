"""The trade history grows by what is new, whatever is merged again."""

from __future__ import annotations

from datetime import date

import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from tickflow.plans import feed, trades
from tickflow.sinks.run_log import RunLog
from tickflow.sources import tables


def same(a, b):
    return a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


def test_merging_in_parts_again_and_after_a_stop_gives_one_history(spark, tmp_path, monkeypatch):
    folder, sf = str(tmp_path / "h"), data_dir("sf0.001")
    messages, landed = tables.tick_messages(spark, sf), tables.tick_files(spark, sf)
    expected = trades.build_trade_history(spark, sf, str(tmp_path / "whole"))
    trades.merge_trades(messages.where("offset % 7 < 4"), landed.where("seq % 5 = 0"), folder)

    def stop(*_):
        raise OSError("stopped between output and report")

    with monkeypatch.context() as patch:
        patch.setattr(RunLog, "finish", stop)
        with pytest.raises(OSError):
            trades.merge_trades(messages.where("offset % 7 < 6"), landed, folder)
    for _ in range(2):
        trades.merge_trades(messages, landed, folder)
        assert same(trades.read_trade_history(spark, folder), expected)
    assert RunLog(spark, f"{folder}/runs").next_run() == 3
    assert expected.agg(F.sum("message_count")).first()[0] == feed.decode_tick_messages(spark, sf).count()
    day = expected.agg(F.max("trade_date")).first()[0]
    assert isinstance(day, date)
    assert same(trades.read_trade_history(spark, folder, [day]), expected.where(F.col("trade_date") == day))


def test_restated_bars_only_widen(spark):
    bars = trades.restate_bars_after_backfill(spark, data_dir("sf0.01"))
    assert not bars.where("old_open IS NOT NULL").isEmpty()
    assert bars.where("low > old_low OR high < old_high OR volume < old_volume").isEmpty()


def test_producers_account_for_all_messages(spark):
    counts = "message_count", "bad_count"
    report, judged = feed.producer_fault_report(spark, data_dir("odd")), feed.validate_tick_messages(spark, data_dir("odd"))
    assert report.agg(*[F.sum(c) for c in counts]).first() == judged.agg(*[F.sum(c) for c in counts]).first()
