"""Ranks over a whole table, and averages where nothing was traded."""

from __future__ import annotations

from pyspark.sql import functions as F

from tickflow.operators.ranking import rank_all
from tickflow.plans.tick_windows import quote_spread_by_symbol_minute, vwap_by_window


def test_ranks_are_distinct_with_a_column_outside_the_order(spark):
    n = 300_000
    rows = spark.range(n).select(F.xxhash64("id").alias("key"), F.concat(F.lit("x"), "id").alias("name"))
    ranks = rank_all(rows, [F.col("key")], partitions=20).agg(F.count_distinct("rank"), F.min("rank"), F.max("rank")).first()
    assert tuple(ranks) == (n, 1, n)


def test_no_volume_gives_no_average_price(spark, tmp_path):
    # A made-up symbol whose ticks carry no volume.
    spark.sql(
        "SELECT 1L AS seq, timestamp'2025-03-04 14:30:00' AS arrival_ts, 'APPL' AS symbol, 'Apple' AS name, 'USD' AS currency, "
        "'NASDAQ' AS stockExchange, 10.0f AS price, 0L AS volume, timestamp'2025-03-04 14:30:00' AS last_trade_time, 'a' AS source_file"
    ).write.parquet(f"{tmp_path}/tick_files.parquet")
    assert {r.vwap for r in vwap_by_window(spark, str(tmp_path)).collect()} == {None}
    assert [r.spread_ratio for r in quote_spread_by_symbol_minute(spark, str(tmp_path)).collect()] == [None]
