"""Similar sets of any size pass the first look and meet in a key."""

from __future__ import annotations

import numpy as np
import pytest

from tickflow.llm.bit_maps import MAP_BITS
from tickflow.llm.shared_shingles import group_keys, may_have_partners, smallest


def _marks(values: np.ndarray) -> np.ndarray:
    found, times = np.unique(values, return_counts=True)
    spots = found[times > 1] & np.uint64((1 << MAP_BITS) - 1)
    marked = np.zeros(1 << (MAP_BITS - 6), dtype=np.uint64)
    np.bitwise_or.at(marked, (spots >> np.uint64(6)).astype(np.int64), np.uint64(1) << (spots & np.uint64(63)))
    return marked


@pytest.mark.parametrize("percent", [80, 90])
def test_every_similar_pair_shares_a_key(percent):
    rng = np.random.default_rng(7)
    sets = []
    for size in [*range(1, 60), 150, 151, 400, 1200] * 5:
        pool = np.unique(rng.integers(0, 1 << 52, 2 * size + 9, dtype=np.uint64))
        rng.shuffle(pool)
        # The second set lacks some elements of the first and has some of its own, as many as similarity allows.
        differ = size * (100 - percent) // 100
        lacks = rng.integers(0, differ + 1)
        own = max((100 * (size - lacks)) // percent - size, 0)
        sets += [np.sort(pool[:size]), np.sort(pool[lacks : size + own])]
    first = np.append(0, np.cumsum([len(s) for s in sets]))
    elements = np.concatenate(sets)
    shown, _ = smallest(elements, first, percent, np.maximum(np.diff(first) // 10, 1))
    assert may_have_partners(elements, first, percent, _marks(shown)).all()
    keys, of = group_keys(elements, first, percent)
    for one in range(0, len(sets), 2):
        both = len(np.intersect1d(sets[one], sets[one + 1]))
        assert 100 * both >= percent * (len(sets[one]) + len(sets[one + 1]) - both)
        assert len(np.intersect1d(keys[of == one], keys[of == one + 1]))
