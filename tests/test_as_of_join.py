"""The last value known at a time, against looking through all rows by hand."""

from __future__ import annotations

import random
from datetime import datetime, timedelta, timezone

import pytest

from tickflow.operators.joins import as_of_join


@pytest.mark.parametrize("block_seconds", [1, 10, 10_000])
def test_equals_looking_through_all_rows(spark, block_seconds):
    rng = random.Random(block_seconds)
    start = datetime(2025, 1, 1, tzinfo=timezone.utc)

    def rows(count):
        # Half-second steps give ties; long silences give gaps of many blocks.
        seconds = lambda: rng.choice([0, 500, 4000]) + rng.randint(0, 40) / 2
        return [(i, rng.choice("abc"), start + timedelta(seconds=seconds())) for i in range(count)]

    right = [(*r, rng.randint(0, 2), r[0] * 1.5) for r in rows(60) if r[1] != "c"]
    left = rows(80)
    known = spark.createDataFrame(right, "offset long, symbol string, at timestamp, partition int, price double")
    wanted = spark.createDataFrame(left, "seq long, symbol string, at timestamp")
    joined = as_of_join(wanted, known, "symbol", "at", ["partition", "offset"], ["price"], block_seconds).collect()
    assert len(joined) == len(left)
    for row in joined:
        _, symbol, at = left[row.seq]
        earlier = [(r[2], r[3], r[0], r[4]) for r in right if r[1] == symbol and r[2] <= at]
        last = max(earlier) if earlier else None
        assert (row["last"] and (row["last"]["price"], row["last"]["at"].timestamp())) == (last and (last[3], last[0].timestamp()))
