"""Time arithmetic for arrival-time windows.

Windows are identified by their end ``E``, a whole epoch second. The window
ending at ``E`` of length ``L`` holds rows with ``E - L <= ts < E``; ends are
multiples of the slide ``S``. A row whose time falls in second ``s`` (its time
floored to a whole second) therefore belongs to every multiple of ``S`` in
``[s + 1, s + L]``.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F


def epoch_second(ts: Column) -> Column:
    """The epoch second a timestamp falls in (floored), as BIGINT."""
    return F.floor(F.unix_micros(ts) / F.lit(1_000_000)).cast("long")


def second_timestamp(seconds: Column) -> Column:
    """A BIGINT epoch second back to a TIMESTAMP."""
    return F.timestamp_seconds(seconds)


def first_window_end(second: Column, slide: int) -> Column:
    """Smallest multiple of ``slide`` that is greater than ``second``."""
    return (F.floor(second / F.lit(slide)) + F.lit(1)).cast("long") * F.lit(slide)


def sliding_window_ends(second: Column, length: int, slide: int) -> Column:
    """Array of the window ends (epoch seconds) whose windows hold epoch second ``second``.

    Empty when the slide exceeds the length and the second falls in a gap.
    """
    if length <= 0 or slide <= 0:
        raise ValueError("window length and slide must be positive whole seconds")
    first = first_window_end(second, slide)
    last = second + F.lit(length)
    return F.when(
        first <= last, F.sequence(first, last, F.lit(slide).cast("long"))
    ).otherwise(F.array().cast("array<bigint>"))


def minute_start(ts: Column) -> Column:
    """Truncate a timestamp to its UTC minute, independent of the session time zone."""
    return F.timestamp_seconds(F.floor(F.unix_micros(ts) / F.lit(60_000_000)) * F.lit(60))


def second_start(ts: Column) -> Column:
    """Truncate a timestamp to its whole second."""
    return F.timestamp_seconds(epoch_second(ts))
