"""Pairs of words one edit apart, by composing an acceptor of words with one edit and itself.

The words of many groups are read by one minimised acceptor. Words of a group
agree outside a window of places, and each group has an initial state of its
own, from which the letters inside the window are read. A composed machine
reads a word, puts in or replaces one letter, and goes on in the acceptor with
the rest; what it accepts are exactly the words one edit away.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from tickflow.llm.text_arrays import mix, ranges

_U = np.uint64
_FINAL = _U(0x5851F42D4C957F2D)


class Window(NamedTuple):
    """Where the first differing letter of two words may stand, in the shorter word of ``length`` letters."""

    length: int
    begin: int
    end: int


class Acceptor(NamedTuple):
    """A minimised acceptor. Words are numbered in order, so each path tells which word of a state it reads.

    ``keys`` (state * 256 + letter, sorted), ``targets`` and ``skipped`` (words
    of the state that come before those through the transition) describe
    transitions; ``first`` is where each state's transitions begin, with the end.
    """

    keys: np.ndarray
    targets: np.ndarray
    skipped: np.ndarray
    first: np.ndarray
    final: np.ndarray

    def step(self, states: np.ndarray, letters: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The transition each state takes on its letter, and whether there is one."""
        wanted = states * 256 + letters
        at = np.minimum(np.searchsorted(self.keys, wanted), max(0, len(self.keys) - 1))
        return at, (self.keys[at] == wanted) if len(self.keys) else np.zeros(len(wanted), dtype=bool)


def build_acceptor(letters: np.ndarray, begins: np.ndarray) -> tuple[Acceptor, np.ndarray, np.ndarray]:
    """An acceptor of sorted rows of letters (0 after the end of a word), one initial state per group.

    ``begins`` marks the first row of each group. Also returns, for every place
    in a row, the state before it and the first row that shares the path there.
    """
    rows, width = letters.shape
    new = np.zeros((width + 1, rows), dtype=bool)
    new[0] = begins
    for place in range(width):
        new[place + 1] = new[place]
        new[place + 1, 1:] |= letters[1:, place] != letters[:-1, place]
    # From the last letter back: states that accept the same endings get the same hash.
    hashes = [np.full(int(new[width].sum()), _FINAL, dtype=_U)]
    sizes = [np.diff(np.append(np.flatnonzero(new[width]), rows))]
    edges = []
    for place in range(width - 1, -1, -1):
        heads = np.flatnonzero(new[place + 1])
        letter = letters[heads, place].astype(_U)
        with np.errstate(over="ignore"):
            passed = np.where(letter == 0, _FINAL, mix(hashes[-1] * _U(0x9E3779B97F4A7C15) + letter))
            opens = np.flatnonzero(new[place][heads])
            total = np.add.reduceat(passed, opens)
        parent = np.cumsum(new[place][heads]) - 1
        before = np.cumsum(sizes[-1]) - sizes[-1]
        edges.append((place, parent, letter.astype(np.int64), before - before[opens][parent]))
        sizes.append(np.add.reduceat(sizes[-1], opens))
        hashes.append(total)
    hashes.reverse()
    edges.reverse()
    levels = np.concatenate([[0], np.cumsum([len(h) for h in hashes])])
    _, shown, state = np.unique(np.concatenate(hashes), return_index=True, return_inverse=True)
    keys, targets, skipped = [], [], []
    final = np.zeros(len(shown), dtype=bool)
    final[state[levels[width] :]] = True
    for place, parent, letter, before in edges:
        node = levels[place] + parent
        stays = shown[state[node]] == node  # one node speaks for all that share its state
        ends = stays & (letter == 0)
        final[state[node[ends]]] = True
        stays &= letter != 0
        keys.append(state[node[stays]] * 256 + letter[stays])
        targets.append(state[levels[place + 1] + np.flatnonzero(stays)])
        skipped.append(before[stays])
    key = np.concatenate(keys)
    order = np.argsort(key)
    key = key[order]
    first = np.searchsorted(key, np.arange(len(shown) + 1) * 256)
    acceptor = Acceptor(key, np.concatenate(targets)[order], np.concatenate(skipped)[order], first, final)
    nodes = np.cumsum(new, axis=1) - 1
    states = state[levels[:-1, None] + nodes]
    starts = np.stack([np.flatnonzero(n)[i] for n, i in zip(new, nodes)])
    return acceptor, states, starts


def _compose(acceptor: Acceptor, letters: np.ndarray, lengths: np.ndarray, states: np.ndarray, starts: np.ndarray,
             places: int) -> tuple[np.ndarray, np.ndarray]:
    """Read every shorter word with one letter replaced or put in at its first ``places`` places."""
    shorter = np.flatnonzero(lengths < letters.shape[1])
    row = np.tile(shorter, places)
    place = np.repeat(np.arange(places), len(shorter))
    state = states[place, row]
    own = letters[row, place]
    fan = np.diff(acceptor.first)[state]
    taken = ranges(acceptor.first[state], fan)
    row, place, own = np.repeat(row, fan), np.repeat(place, fan), np.repeat(own, fan)
    other = acceptor.keys[taken] % 256 != own
    row, place, taken = row[other], place[other], taken[other]
    accepted = starts[place, row] + acceptor.skipped[taken]
    state = acceptor.targets[taken]
    # A replaced letter goes on behind its place, one put in goes on with the letter there.
    replaces = place < lengths[row]
    rest = np.concatenate([place[replaces] + 1, place])
    row, state, accepted = (np.concatenate([a[replaces], a]) for a in (row, state, accepted))
    found = []
    while len(row):
        ended = rest == lengths[row]
        done = ended & acceptor.final[state]
        found.append((row[done], accepted[done]))
        row, state, accepted, rest = (a[~ended] for a in (row, state, accepted, rest))
        at, known = acceptor.step(state, letters[row, rest])
        row, accepted, rest, at = row[known], accepted[known] + acceptor.skipped[at[known]], rest[known] + 1, at[known]
        state = acceptor.targets[at]
    return np.concatenate([f[0] for f in found] or [np.zeros(0, int)]), np.concatenate([f[1] for f in found] or [np.zeros(0, int)])


def one_edit_pairs(words: np.ndarray, lengths: np.ndarray, window: Window) -> tuple[np.ndarray, np.ndarray]:
    """Index pairs of words that agree but for one letter replaced, put in or left out.

    ``words`` holds different words as rows of Latin-1 letters, 0 behind the
    end. They have the window's length or one letter more. Every pair
    whose first differing place is in the window and that has a word of the
    window's length comes once in each direction.
    """
    right = max(0, window.length - window.end)
    width = window.length + 1 - window.begin - right
    same = np.concatenate(
        [words[:, : window.begin], words[np.arange(len(words))[:, None], (lengths - right)[:, None] + np.arange(right)]], axis=1
    )
    inside = words[:, window.begin : window.begin + width].copy()
    inner = lengths - window.begin - right
    inside[inner < width, width - 1] = 0
    keyed = np.ascontiguousarray(np.concatenate([same, inside], axis=1))
    order = np.argsort(keyed.view(f"S{keyed.shape[1]}").ravel(), kind="stable")
    same, inside, inner = same[order], inside[order], inner[order]
    begins = np.ones(len(order), dtype=bool)
    begins[1:] = (same[1:] != same[:-1]).any(axis=1)
    acceptor, states, starts = build_acceptor(inside, begins)
    one, other = _compose(acceptor, inside, inner, states, starts, window.end - window.begin)
    # Longer words are not read, so their pairs are turned round; replaced letters come from both sides.
    turned = inner[other] == width
    return order[np.concatenate([one, other[turned]])], order[np.concatenate([other, one[turned]])]
