"""Correlation of price changes equals a plain computation, over several blocks and spans. All prices are made up."""

from __future__ import annotations

import math
import random
from itertools import combinations

import numpy as np

from tickflow.operators.correlation import correlate_changes, price_changes
from tickflow.operators.minute_prices import last_minute, minute_closings


def plain(closings: dict[str, dict[int, float]], last: int) -> dict[tuple[str, str], tuple[int, float | None]]:
    changes = {}
    for symbol, prices in closings.items():
        price, changes[symbol] = None, {}
        for minute in range(min(prices), last + 1):
            now = prices.get(minute, price)
            if price is not None:
                changes[symbol][minute] = now / price - 1
            price = now
    found = {}
    for a, b in combinations(sorted(changes), 2):
        both = sorted(changes[a].keys() & changes[b].keys())
        x, y = ([changes[s][m] for m in both] for s in (a, b))
        varies = len(set(x)) > 1 and len(set(y)) > 1
        found[a, b] = len(both), float(np.corrcoef(x, y)[0, 1]) if varies else None
    return found


def test_correlation_over_blocks_and_spans(spark):
    rng = random.Random(4)
    closings = {f"S{i}": {m: rng.uniform(1, 9) for m in rng.sample(range(100, 140), rng.randint(1, 30))} for i in range(11)}
    closings["twin"] = {m: 2 * price for m, price in closings["S3"].items()}
    closings["flat"] = {100: 5.0, 120: 5.0}
    closings["doubling"] = {m: 2.0 ** (m - 100) for m in range(100, 140)}
    closings["new"] = {139: 1.0}
    closings["S0"][139] = 3.0
    rows = [(symbol, minute, price) for symbol, prices in closings.items() for minute, price in prices.items()]
    changes = price_changes(spark.createDataFrame(rows, "symbol string, minute long, closing double")).persist()
    expected = plain(closings, 139)
    assert expected["S3", "twin"][1] > 0.999999
    for sizes in ((128, 4096), (4, 7)):
        found = {(r.symbol_a, r.symbol_b): (r.minute_count, r.correlation) for r in correlate_changes(changes, 139, *sizes).collect()}
        assert found.keys() == expected.keys()
        for pair, (count, value) in expected.items():
            assert found[pair][0] == count, pair
            assert (found[pair][1] is None) == (value is None), pair
            assert value is None or math.isclose(found[pair][1], value, abs_tol=1e-9), pair


def test_no_ticks(spark):
    ticks = spark.createDataFrame([], "symbol string, price float, arrival_ts timestamp, seq long")
    closings = minute_closings(ticks)
    assert last_minute(closings) is None
    assert correlate_changes(price_changes(closings), 0).collect() == []
    plan = closings._jdf.queryExecution().executedPlan().toString()
    assert "HashAggregate" in plan and "SortAggregate" not in plan
