"""Approximate jobs meet their error bounds against exact answers."""

from __future__ import annotations

import math

import pandas as pd

from conftest import data_dir
from oracle import duckdb_frame
from tickflow.plans import sketches


def test_distinct_estimates_within_bounds(spark):
    tables = data_dir("sf0.01")
    got = sketches.approx_distinct_records_by_window(spark, tables).toPandas()
    exact = duckdb_frame(
        """WITH t AS (SELECT (symbol, name, currency, stockExchange, price, volume, last_trade_time) AS r,
                 CAST(floor(epoch_us(arrival_ts) / 1000000) AS BIGINT) AS s FROM tick_files),
           w AS (SELECT r, unnest(range(s + 1, s + 6)) AS e FROM t)
           SELECT e, count(*) AS n, count(DISTINCT r) AS d FROM w GROUP BY e""",
        tables,
    )
    got["e"] = (pd.to_datetime(got.window_end).astype("int64") // 10**9) if got.window_end.dtype.kind == "M" else 0
    merged = got.merge(exact, on="e")
    assert len(merged) == len(got) == len(exact)
    assert (merged.tick_count == merged.n).all()
    err = (merged.distinct_estimate - merged.d).abs() / merged.d
    assert (err <= 0.15).all() and (err <= 0.05).mean() >= 0.95


def test_quantiles_within_rank_error(spark):
    tables = data_dir("sf0.01")
    got = sketches.approx_price_quantiles_by_symbol_minute(spark, tables).toPandas()
    prices = spark.read.parquet(f"{tables}/tick_files.parquet").toPandas()
    prices = prices.dropna(subset=["symbol", "price"])
    prices["minute"] = prices.arrival_ts.dt.floor("min")
    groups = {k: sorted(v.price.tolist()) for k, v in prices.groupby(["symbol", "minute"])}
    assert len(groups) == len(got)
    for row in got.itertuples():
        values = groups[(row.symbol, pd.Timestamp(row.minute_start))]
        n = len(values)
        assert row.tick_count == n
        slack = max(1, n / 100)
        for q, est in ((0.5, row.p50), (0.95, row.p95)):
            target = math.ceil(q * n)
            positions = [i + 1 for i, v in enumerate(values) if v == est]
            assert positions, (row, q)
            assert min(abs(p - target) for p in positions) <= slack


def test_heavy_symbols_match_brute_force(spark):
    tables = data_dir("sf0.01")
    got = {r.symbol: r.volume_share for r in sketches.approx_heavy_symbols(spark, tables).collect()}
    ticks = spark.read.parquet(f"{tables}/tick_files.parquet").toPandas().dropna(subset=["symbol", "volume"])
    shares = ticks.groupby("symbol").volume.sum() / ticks.volume.sum()
    must = set(shares[shares >= 0.01].index)
    may = set(shares[shares >= 0.009].index)
    assert must <= set(got) <= may
    for symbol, share in got.items():
        assert abs(share - shares[symbol]) <= 0.05 * shares[symbol]


def test_record_hash_tells_null_positions_apart(spark):
    from tickflow.plans.sketches import record_hash

    # Made-up records that differ only in which field is null.
    rows = [("APPL", None, "USD", "NASDAQ", 1.0, 1, None), (None, "APPL", "USD", "NASDAQ", 1.0, 1, None)]
    df = spark.createDataFrame(
        rows,
        "symbol string, name string, currency string, stockExchange string, price float, volume bigint, "
        "last_trade_time timestamp",
    )
    assert df.select(record_hash().alias("h")).distinct().count() == 2
