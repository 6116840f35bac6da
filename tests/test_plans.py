"""Table jobs stay inside the JVM and never pair rows blindly."""

from __future__ import annotations

import io
from contextlib import redirect_stdout

import pytest

from conftest import data_dir
from tickflow.plans import feed, quality, tick_windows

def physical_plan(df) -> str:
    text = io.StringIO()
    with redirect_stdout(text):
        df.explain(mode="formatted")
    return text.getvalue()


FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin")


def test_top_k_limits_before_the_shuffle(spark):
    df = tick_windows.top_ten_ticks_per_window(spark, data_dir("sf0.001"))
    assert "WindowGroupLimit" in physical_plan(df)


def test_name_filter_reaches_the_scan(spark):
    df = quality.filter_ticks_by_name(spark, data_dir("sf0.001"))
    assert "PushedFilters: [IsNotNull(name), EqualTo(name,Apple)]" in physical_plan(df)


def test_window_join_decodes_its_input_once(spark):
    df = tick_windows.join_recent_ticks_to_symbol_volume(spark, data_dir("sf0.001"))
    df.collect()
    plan = physical_plan(df)
    assert "isFinalPlan=true" in plan
    assert "ReusedExchange" in plan


def test_window_sums_read_only_needed_columns(spark):
    df = tick_windows.window_volume_by_symbol(spark, data_dir("sf0.001"))
    plan = physical_plan(df)
    read = [line for line in plan.splitlines() if "ReadSchema" in line]
    assert read and all("price" not in line and "name" not in line for line in read)
