"""Texts of an Arrow batch as flat NumPy arrays, for vectorised work inside Spark tasks.

A word is a maximal run of bytes other than space and the control characters
tab to carriage return; A-Z count as a-z. Every word gets a 64-bit hash that
depends on its bytes alone, so equal words have equal hashes in every task.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Text bytes handled at once inside a task; a longer text is handled alone.
CHUNK_BYTES = 1 << 20

_BASE = np.uint64(0x9E3779B97F4A7C15 | 5)
_U = np.uint64


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values over all bits (an invertible finaliser of shifts and odd products)."""
    with np.errstate(over="ignore"):
        x = (x ^ (x >> _U(30))) * _U(0xBF58476D1CE4E5B9)
        x = (x ^ (x >> _U(27))) * _U(0x94D049BB133111EB)
        return x ^ (x >> _U(31))


_tables: list[np.ndarray] = []


def _powers(count: int) -> tuple[np.ndarray, np.ndarray]:
    """At least the first ``count`` powers of the hash base and of its inverse, modulo 2**64.

    A worker keeps one pair of tables, as long as its longest text so far needed.
    """
    if not _tables or len(_tables[0]) < count:
        size = 1 << max(12, int(count - 1).bit_length())
        _tables.clear()
        with np.errstate(over="ignore"):
            for base in (_BASE, _U(pow(int(_BASE), -1, 1 << 64))):
                table = np.full(size, base, dtype=np.uint64)
                table[0] = 1
                _tables.append(np.multiply.accumulate(table, out=table))
    return _tables[0], _tables[1]


def span_sums(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Polynomial sum of each span of ``values`` (uint64), the same wherever the span stands.

    The sum of two spans put together is the first sum plus the second times
    ``power`` of the first one's length.
    """
    powers, inverses = _powers(len(values) + 1)
    total = np.zeros(len(values) + 1, dtype=np.uint64)
    with np.errstate(over="ignore"):
        np.cumsum(values * powers[: len(values)], out=total[1:])
        return (total[ends] - total[starts]) * inverses[starts]


def power(lengths: np.ndarray) -> np.ndarray:
    """The hash base to the power of each length."""
    return _powers(int(lengths.max(initial=0)) + 1)[0][lengths]


def power_of(length: int) -> np.uint64:
    """The hash base to the power of any one length."""
    return _U(pow(int(_BASE), length, 1 << 64))


def span_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each span of ``values`` (uint64), the same wherever the span stands."""
    return mix(span_sums(values, starts, ends))


@cache
def _byte_values() -> np.ndarray:
    values = mix(np.arange(1, 257, dtype=np.uint64) * _BASE)
    values[ord("A") : ord("Z") + 1] = values[ord("a") : ord("z") + 1]
    return values


@cache
def _white() -> np.ndarray:
    white = np.zeros(256, dtype=bool)
    white[[9, 10, 11, 12, 13, 32]] = True
    return white


def chunks(batches: Iterator[pa.RecordBatch], column: str, limit: int = CHUNK_BYTES) -> Iterator[pa.RecordBatch]:
    """Split batches so that no slice holds more than ``limit`` text bytes, unless it is one row."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        total = np.cumsum(sizes, dtype=np.int64)
        start = 0
        while start < batch.num_rows:
            before = total[start - 1] if start else 0
            end = max(start + 1, int(np.searchsorted(total, before + limit, side="right")))
            yield batch.slice(start, end - start)
            start = end
        del batch, sizes
        pa.default_memory_pool().release_unused()


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all texts (null: empty) and the offset where each text begins, with the end."""
    texts = pc.fill_null(column.cast(pa.large_string()), "")
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    if len(texts) == 0 or offsets[-1] == offsets[0]:
        return np.zeros(0, dtype=np.uint8), np.zeros(len(texts) + 1, dtype=np.int64)
    data = np.frombuffer(texts.buffers()[2], dtype=np.uint8)[offsets[0] : offsets[-1]]
    return data, offsets - offsets[0]


class Words(NamedTuple):
    """Words of many texts in order: byte spans, hashes, and each text's first word (with the end)."""

    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    first: np.ndarray


def words(data: np.ndarray, offsets: np.ndarray) -> Words:
    """Find and hash the words of all texts; ``data`` and ``offsets`` as ``text_bytes`` returns them."""
    inside = np.zeros(len(data) + 2, dtype=bool)
    np.logical_not(_white()[data], out=inside[1:-1])
    begins = inside[1:-1] & ~inside[:-2]
    heads = offsets[:-1][offsets[:-1] < offsets[1:]]
    begins[heads] = inside[1:-1][heads]
    starts = np.flatnonzero(begins)
    closes = inside[1:-1] & ~inside[2:]
    closes[offsets[1:][offsets[:-1] < offsets[1:]] - 1] |= inside[1:-1][offsets[1:][offsets[:-1] < offsets[1:]] - 1]
    ends = np.flatnonzero(closes) + 1
    return Words(starts, ends, span_hashes(_byte_values()[data], starts, ends), np.searchsorted(starts, offsets))


def owners(first: np.ndarray) -> np.ndarray:
    """For each item, the index of its group, given where each group begins (with the end)."""
    return np.repeat(np.arange(len(first) - 1), np.diff(first))


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """All indexes of the ranges [start, start + length), one range after another."""
    total = int(lengths.sum())
    shift = np.repeat(starts - (np.cumsum(lengths) - lengths), lengths)
    return np.arange(total, dtype=np.int64) + shift
