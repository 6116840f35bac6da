"""Per-second top names against a brute-force replay, on made-up ticks."""

from __future__ import annotations

import random
from datetime import datetime, timedelta

import pytest

from tickflow.plans.totals import top_totals_per_second

T0 = datetime(2025, 3, 4, 14, 30)


def brute_force(rows, k):
    """Replay second by second, carrying every name forward."""
    seconds = sorted({int(s) for _, _, s in rows})
    totals, out = {}, {}
    by_second = {}
    for name, volume, s in rows:
        by_second.setdefault(int(s), []).append((name, volume))
    for s in range(seconds[0], seconds[-1] + 1):
        for name, volume in by_second.get(s, []):
            totals[name] = totals.get(name, 0) + volume
        ranked = sorted(totals.items(), key=lambda kv: (-kv[1], kv[0]))[:k]
        out[s + 1] = [(i + 1, n, v) for i, (n, v) in enumerate(ranked)]
    return out


def run(spark, rows, k):
    df = spark.createDataFrame(
        [(n, v, T0 + timedelta(seconds=s)) for n, v, s in rows], "name string, volume bigint, arrival_ts timestamp"
    )
    got = {}
    for r in top_totals_per_second(df, k).collect():
        second = int((r.batch_end - T0).total_seconds())
        got.setdefault(second, []).append((r["rank"], r.name, r.total_volume))
    return {s: sorted(v) for s, v in got.items()}


@pytest.mark.parametrize("seed", [1, 2])
def test_matches_brute_force(spark, seed):
    rng = random.Random(seed)
    # Made-up feed: 40 names, a hot one, idle stretches, 600 seconds.
    names = [f"n{i}" for i in range(40)]
    rows = []
    for _ in range(1500):
        name = "hot" if rng.random() < 0.3 else rng.choice(names)
        second = rng.choice([rng.uniform(0, 200), rng.uniform(350, 600)])
        rows.append((name, rng.randint(5, 99999), second))
    expected = {s + 0: v for s, v in brute_force([(n, v, int(s)) for n, v, s in rows], 3).items()}
    got = run(spark, rows, 3)
    assert got == expected


def test_totals_that_fall(spark):
    # Made-up ticks where a leader's total drops below an idle name's.
    rows = [("a", 100, 0), ("b", 50, 1), ("c", 40, 2), ("a", -90, 5), ("d", 1, 9)]
    assert run(spark, rows, 2) == brute_force(rows, 2)
