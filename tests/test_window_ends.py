"""Window membership matches its definition for any length and slide."""

from __future__ import annotations

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tickflow.functions.time import epoch_second, sliding_window_ends


def brute_force(micros: int, length: int, slide: int) -> list[int]:
    """Window ends E (multiples of slide) with E - length <= t < E, t in seconds."""
    t = micros / 1_000_000
    lo = int(t) - length - slide
    return [e for e in range(lo, int(t) + length + slide + 2) if e % slide == 0 and e - length <= t < e]


@settings(max_examples=25, deadline=None)
@given(
    st.lists(st.integers(min_value=-10**12, max_value=2 * 10**15), min_size=1, max_size=20),
    st.integers(min_value=1, max_value=40),
    st.integers(min_value=1, max_value=40),
)
def test_window_ends_match_definition(spark, micros, length, slide):
    df = spark.createDataFrame([(m,) for m in micros], "m bigint").select(
        "m", sliding_window_ends(epoch_second(F.timestamp_micros("m")), length, slide).alias("ends")
    )
    for row in df.collect():
        assert list(row.ends) == brute_force(row.m, length, slide)
