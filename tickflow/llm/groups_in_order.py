"""Groups of rows that follow each other in sorted Arrow batches."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa


def groups(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Tables of whole groups, and where each group begins in its table (with the end).

    Rows must come sorted by ``keys`` (integers that are not null). Only the
    group that may go on in the next batch is held back.
    """
    held: list[pa.RecordBatch] = []

    def begins(table: pa.Table) -> np.ndarray:
        new = np.ones(table.num_rows + 1, dtype=bool)
        new[1:-1] = False
        for key in keys:
            values = table.column(key).to_numpy()
            new[1:-1] |= values[1:] != values[:-1]
        return np.flatnonzero(new)

    for batch in batches:
        if not batch.num_rows:
            continue
        same = held and all(held[-1].column(k)[-1] == batch.column(k)[-1] for k in keys)
        held.append(batch)
        if same:
            continue
        table = pa.Table.from_batches(held).combine_chunks()
        first = begins(table)
        if len(first) > 2:
            yield table.slice(0, first[-2]), first[:-1]
        held = table.slice(first[-2]).combine_chunks().to_batches()
    if held:
        table = pa.Table.from_batches(held).combine_chunks()
        yield table, begins(table)
