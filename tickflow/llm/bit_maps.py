"""Bit maps of fixed size that tell tasks which rows can matter.

A bit set by chance lets a row through that a later join drops; no row that
matters is ever left out. So results do not depend on the size of the map.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Size of a map in bits, as a power of two.
MAP_BITS = 27

_U = np.uint64


def bit_map(keys: DataFrame) -> np.ndarray:
    """A map with the bit of every key set; ``keys`` has one column of integers."""
    spot = F.col(keys.columns[0]).bitwiseAND((1 << MAP_BITS) - 1)
    spots = keys.select(spot.alias("spot")).distinct()
    words = spots.groupBy(F.shiftright("spot", 6).alias("word")).agg(
        F.expr("bit_or(shiftleft(1L, cast(spot & 63 AS INT)))").alias("bits")
    )
    found = words.toArrow()  # at most 2**MAP_BITS bits
    marked = np.zeros(1 << (MAP_BITS - 6), dtype=np.uint64)
    marked[found.column("word").to_numpy()] = found.column("bits").to_numpy().astype(np.int64).view(np.uint64)
    return marked


def is_marked(marked: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Whether each key's bit is set."""
    spots = keys.astype(np.uint64) & _U((1 << MAP_BITS) - 1)
    return (marked[(spots >> _U(6)).astype(np.int64)] >> (spots & _U(63))) & _U(1) > 0
