"""Byte-pair encoding of many texts at once.

Texts are cut into pre-tokens, each distinct pre-token is encoded once, and
its ids are copied to every place where it stands. A pre-token is held as
contiguous arrays of parts and of the merge ranks between neighbours; the
lowest rank is merged, one boundary deleted and the two neighbouring ranks
looked up anew, until no pair has a rank. Many short pre-tokens take these
steps together, one row each.

``Vocabulary`` reads a ``tokenizers`` JSON file with a byte-level BPE model
and one of two settings: spaces kept in front of words, or white space dropped,
text lower-cased and word ends marked.
"""

from __future__ import annotations

import json
import os
import sys
import unicodedata
from collections.abc import Iterator
from functools import cache
from typing import NamedTuple

import numpy as np

from tickflow.llm.text_arrays import mix, owners, ranges, span_hashes

#: Pre-tokens longer than this many bytes are encoded one by one.
SHORT_BYTES = 48
#: Distinct pre-tokens that a task remembers before it starts afresh.
REMEMBERED = 1_500_000

_NONE = np.int32(np.iinfo(np.int32).max)
_OTHER, _LETTER, _NUMBER, _SPACE, _SPECIAL = range(5)


@cache
def byte_characters() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    printable = [*range(ord("!"), ord("~") + 1), *range(ord("¡"), ord("¬") + 1), *range(ord("®"), ord("ÿ") + 1)]
    rest = iter(range(256, 512))
    return [chr(b) if b in printable else chr(next(rest)) for b in range(256)]


@cache
def _classes() -> np.ndarray:
    """Class of every code point: letter, number, white space or other."""
    kinds = {"L": _LETTER, "N": _NUMBER, "Z": _SPACE}
    table = np.fromiter(
        (kinds.get(unicodedata.category(chr(c))[0], _OTHER) for c in range(sys.maxunicode + 1)), np.uint8
    )
    table[[9, 10, 11, 12, 13, 0x85]] = _SPACE
    return table


@cache
def _code_values() -> np.ndarray:
    return mix(np.arange(1, sys.maxunicode + 2, dtype=np.uint64))


class Encoded(NamedTuple):
    """Ids of all texts one after another, and where each text's ids begin (with the end)."""

    ids: np.ndarray
    first: np.ndarray


class Vocabulary:
    """A byte-level BPE vocabulary; see the module's description."""

    def __init__(self, definition: str):
        parsed = json.loads(definition)
        model = parsed["model"]
        if model["type"] != "BPE" or model.get("unk_token") or model.get("byte_fallback") or model.get("ignore_merges"):
            raise ValueError("only plain byte-level BPE models are supported")
        self.word_ends = bool(model.get("end_of_word_suffix"))
        suffix = model.get("end_of_word_suffix") or ""
        self.special = {x["content"]: x["id"] for x in parsed.get("added_tokens") or []}
        ids = model["vocab"]
        self.tokens = {i: t for t, i in ids.items()} | {i: t for t, i in self.special.items()}
        self.byte_ids = np.array([ids[c] for c in byte_characters()], dtype=np.int32)
        self.last_ids = np.array([ids[c + suffix] for c in byte_characters()], dtype=np.int32)
        pairs = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in model["merges"]]
        keys = np.array([(ids[a] << 32) | ids[b] for a, b in pairs], dtype=np.int64)
        self.merged = np.array([ids[a + b] for a, b in pairs], dtype=np.int32)
        order = np.argsort(keys, kind="stable")
        self.pair_keys, self.pair_ranks = keys[order], order.astype(np.int32)
        self._forget()

    def _forget(self) -> None:
        self._known = np.zeros(0, dtype=np.uint64)
        self._place = np.zeros(0, dtype=np.int64)
        self._sizes = np.zeros(0, dtype=np.int64)
        self._starts = np.zeros(0, dtype=np.int64)
        self._ids = np.zeros(0, dtype=np.uint32)

    # Pre-tokens

    def _pretokens(self, codes: np.ndarray, kinds: np.ndarray, edges: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Spans of the pre-tokens; ``edges`` are positions that no pre-token may cross."""
        n = len(codes)
        changes = np.empty(n + 1, dtype=bool)
        changes[0] = changes[n] = True
        np.not_equal(kinds[1:], kinds[:-1], out=changes[1:n])
        changes[edges] = True
        starts = np.flatnonzero(changes)
        starts, ends = starts[:-1], starts[1:]
        kind = kinds[starts]
        closed = np.zeros(n + 1, dtype=bool)
        closed[edges] = True

        # An apostrophe alone before s, t, m, d, re, ve or ll is a contraction of its own.
        after_space = np.zeros(len(starts), dtype=bool)
        if not self.word_ends:
            after_space[1:] = (codes[starts[1:] - 1] == 32) & ~closed[starts[1:]]
        quotes = np.flatnonzero((ends - starts == 1) & (codes[starts] == 39) & ~after_space & ~closed[ends])
        quotes = quotes[quotes + 1 < len(starts)]
        quotes = quotes[kind[quotes + 1] == _LETTER]
        one = codes[starts[quotes + 1]]
        two = codes[np.minimum(starts[quotes + 1] + 1, n - 1)]
        long = ends[quotes + 1] - starts[quotes + 1] > 1
        takes = np.where(np.isin(one, [ord(c) for c in "stmd"]), 1, 0)
        pair = long & (((two == ord("e")) & ((one == ord("r")) | (one == ord("v")))) | ((one == ord("l")) & (two == ord("l"))))
        takes = np.where(pair, 2, takes)
        quotes, takes = quotes[takes > 0], takes[takes > 0]
        ends = ends.copy()
        starts = starts.copy()
        ends[quotes] += takes
        starts[quotes + 1] += takes

        if self.word_ends:
            keep = (kind != _SPACE) & (starts < ends)
            starts, ends, kind = starts[keep], ends[keep], kind[keep]
            # Numbers are single characters here.
            counts = np.where(kind == _NUMBER, ends - starts, 1)
            if (counts > 1).any():
                at = ranges(starts, counts)
                digit = np.repeat(kind == _NUMBER, counts)
                ends = np.where(digit, at + 1, np.repeat(ends, counts))
                starts = at
            return starts, ends

        # The last character of white space before other text: a space joins what follows, others stand alone.
        inner = (kind == _SPACE) & ~closed[ends]
        last = ends - 1
        joins = np.zeros(len(starts), dtype=bool)
        joins[1:] = inner[:-1] & (codes[last[:-1]] == 32) & (kind[1:] != _SPECIAL)
        alone = inner & (codes[last] != 32) & (ends - starts > 1)
        before = np.zeros(len(starts), dtype=bool)
        before[:-1] = joins[1:]
        ends[before] -= 1
        starts[joins] -= 1
        extra = last[alone]
        ends[alone] -= 1
        keep = starts < ends
        starts, ends = np.concatenate([starts[keep], extra]), np.concatenate([ends[keep], extra + 1])
        if len(extra):
            order = np.argsort(starts, kind="stable")
            starts, ends = starts[order], ends[order]
        return starts, ends

    def _prepare(self, text: str) -> str:
        if not self.word_ends:
            return text
        # Lower-casing is by character, so a capital sigma never takes its word-final form.
        return unicodedata.normalize("NFC", text).replace("Σ", "σ").lower()

    # Merging

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Merge rank of each pair of neighbouring parts; the highest number where they never merge."""
        keys = (left.astype(np.int64) << 32) | right
        at = np.minimum(np.searchsorted(self.pair_keys, keys), len(self.pair_keys) - 1)
        return np.where(self.pair_keys[at] == keys, self.pair_ranks[at], _NONE)

    def _merge_short(self, parts: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Merge rows of equally many parts, one merge per row and step; yields rows as they are done."""
        rows = np.arange(len(parts))
        ranks = self._ranks(parts[:, :-1], parts[:, 1:])
        while parts.shape[1] > 1 and len(rows):
            at = ranks.argmin(axis=1)
            lowest = ranks[np.arange(len(rows)), at]
            done = lowest == _NONE
            if done.any():
                yield rows[done], parts[done]
                live = ~done
                rows, parts, ranks, at, lowest = rows[live], parts[live], ranks[live], at[live], lowest[live]
            each = np.arange(len(rows))
            parts[each, at] = self.merged[lowest]
            # Delete the boundary behind the merged part, and the rank that stood for it.
            keep = np.ones(parts.shape, dtype=bool)
            keep[each, at + 1] = False
            parts = parts[keep].reshape(len(rows), parts.shape[1] - 1)
            keep = np.ones(ranks.shape, dtype=bool)
            keep[each, at] = False
            ranks = ranks[keep].reshape(len(rows), ranks.shape[1] - 1)
            left, right = np.flatnonzero(at > 0), np.flatnonzero(at < ranks.shape[1])
            ranks[left, at[left] - 1] = self._ranks(parts[left, at[left] - 1], parts[left, at[left]])
            ranks[right, at[right]] = self._ranks(parts[right, at[right]], parts[right, at[right] + 1])
        if len(rows):
            yield rows, parts

    def _merge_long(self, parts: np.ndarray) -> np.ndarray:
        """Merge one long pre-token; all places of the lowest rank merge in one step."""
        while len(parts) > 1:
            ranks = self._ranks(parts[:-1], parts[1:])
            lowest = ranks.min()
            if lowest == _NONE:
                break
            at = np.flatnonzero(ranks == lowest)
            # Overlapping places (a run of one part) merge from the left, every second one.
            run = np.concatenate([[0], np.flatnonzero(np.diff(at) > 1) + 1])
            place = np.arange(len(at)) - np.repeat(run, np.diff(np.append(run, len(at))))
            at = at[place % 2 == 0]
            keep = np.ones(len(parts), dtype=bool)
            keep[at + 1] = False
            parts = parts.copy()
            parts[at] = self.merged[lowest]
            parts = parts[keep]
        return parts

    def encode_pieces(self, pieces: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of many pre-tokens one after another, and how many each has."""
        lengths = np.fromiter(map(len, pieces), np.int64, len(pieces))
        raw = np.frombuffer(b"".join(pieces), dtype=np.uint8)
        begins = np.cumsum(lengths) - lengths
        all_parts = self.byte_ids[raw]
        filled = lengths > 0
        all_parts[(begins + lengths - 1)[filled]] = self.last_ids[raw[(begins + lengths - 1)[filled]]]
        sizes = np.zeros(len(pieces), dtype=np.int64)
        found: list[tuple[np.ndarray, np.ndarray]] = []
        order = np.argsort(lengths, kind="stable")
        for length in range(1, SHORT_BYTES + 1):
            rows = order[np.searchsorted(lengths[order], length) : np.searchsorted(lengths[order], length, side="right")]
            if not len(rows):
                continue
            parts = all_parts[begins[rows][:, None] + np.arange(length)]
            for done, merged in self._merge_short(parts):
                sizes[rows[done]] = merged.shape[1]
                found.append((rows[done], merged.ravel()))
        for row in np.flatnonzero(lengths > SHORT_BYTES):
            merged = self._merge_long(all_parts[begins[row] : begins[row] + lengths[row]])
            sizes[row] = len(merged)
            found.append((np.array([row]), merged))
        ids = np.zeros(int(sizes.sum()), dtype=np.uint32)
        places = np.cumsum(sizes) - sizes
        for rows, values in found:
            ids[ranges(places[rows], sizes[rows])] = values
        return ids, sizes

    # Texts

    def _look_up(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Every pre-token's place among the remembered ones, and each text's first pre-token (with the end)."""
        texts = [self._split_special(t) for t in texts] if self.special else [[t] for t in texts]
        flat = [part if i % 2 else self._prepare(part) for parts in texts for i, part in enumerate(parts)]
        joined = "".join(flat)
        special = np.array([i % 2 for parts in texts for i in range(len(parts))], dtype=bool)
        lengths = np.fromiter(map(len, flat), np.int64, len(flat))
        bounds = np.concatenate([[0], np.cumsum(lengths)])
        firsts = np.concatenate([[0], np.cumsum([len(parts) for parts in texts], dtype=np.int64)]).astype(np.int64)
        text_bounds = bounds[firsts]
        if not joined:
            return np.zeros(0, dtype=np.int64), np.zeros(len(texts) + 1, dtype=np.int64)
        codes = np.frombuffer(joined.encode("utf-32-le"), dtype=np.uint32)
        kinds = _classes()[codes]
        for i in np.flatnonzero(special):
            kinds[bounds[i] : bounds[i + 1]] = _SPECIAL
        starts, ends = self._pretokens(codes, kinds, bounds)
        values = _code_values()[codes]
        hashes = span_hashes(values, starts, ends)
        marked = kinds[starts] == _SPECIAL
        hashes[marked] = ~hashes[marked]  # a special token is not the same text read as plain text

        unique, where, inverse = np.unique(hashes, return_index=True, return_inverse=True)
        at = np.minimum(np.searchsorted(self._known, unique), max(0, len(self._known) - 1))
        new = self._known[at] != unique if len(self._known) else np.ones(len(unique), dtype=bool)
        if new.any():
            if len(self._known) + int(new.sum()) > REMEMBERED and len(self._known):
                self._forget()
                new = np.ones(len(unique), dtype=bool)
            spans = where[new]
            pieces = [joined[a:b].encode() for a, b in zip(starts[spans].tolist(), ends[spans].tolist())]
            is_special = kinds[starts[spans]] == _SPECIAL
            ids, sizes = self.encode_pieces([b"" if s else p for p, s in zip(pieces, is_special.tolist())])
            if is_special.any():
                named = {i: self.special[pieces[i].decode()] for i in np.flatnonzero(is_special)}
                places = np.cumsum(sizes) - sizes
                ids = np.insert(ids, [places[i] for i in named], list(named.values()))
                sizes[list(named)] = 1
            self._remember(unique[new], ids, sizes)
            at = np.searchsorted(self._known, unique)
        return self._place[at][inverse], np.searchsorted(starts, text_bounds)

    def _remember(self, hashes: np.ndarray, ids: np.ndarray, sizes: np.ndarray) -> None:
        starts = np.cumsum(sizes) - sizes + len(self._ids)
        known = np.concatenate([self._known, hashes])
        place = np.concatenate([self._place, np.arange(len(self._sizes), len(self._sizes) + len(hashes))])
        order = np.argsort(known, kind="stable")
        self._known, self._place = known[order], place[order]
        self._sizes = np.concatenate([self._sizes, sizes])
        self._starts = np.concatenate([self._starts, starts])
        self._ids = np.concatenate([self._ids, ids.astype(np.uint32)])

    def _split_special(self, text: str) -> list[str]:
        """Parts of a text; every second part is a special token."""
        if "<|" not in text and all("<|" in s for s in self.special):
            return [text]
        parts, begin = [], 0
        while True:
            found = [(p, -len(s), s) for s in self.special if (p := text.find(s, begin)) >= 0]
            if not found:
                return [*parts, text[begin:]]
            at, _, token = min(found)
            parts += [text[begin:at], token]
            begin = at + len(token)

    def encode(self, texts: list[str]) -> Encoded:
        """Ids of every text, without begin, end or other added tokens."""
        place, first = self._look_up(texts)
        sizes = self._sizes[place]
        ids = self._ids[ranges(self._starts[place], sizes)]
        total = np.concatenate([[0], np.cumsum(sizes)])
        return Encoded(ids, total[first])

    def count(self, texts: list[str]) -> np.ndarray:
        """Tokens of every text: pieces per distinct pre-token, joined to its places and summed."""
        place, first = self._look_up(texts)
        return np.bincount(owners(first), weights=self._sizes[place], minlength=len(texts)).astype(np.int64)

    def decode(self, ids: np.ndarray) -> str:
        """Text of ids: bytes put together, or tokens with a space between where word ends are marked."""
        tokens = [self.tokens[i] for i in ids.tolist()]
        if self.word_ends:
            return " ".join(tokens)
        back = {c: b for b, c in enumerate(byte_characters())}
        special = set(self.special)
        return b"".join(
            t.encode() if t in special else bytes(back[c] for c in t) for t in tokens
        ).decode("utf-8", errors="replace")


@cache
def vocabulary(definition: str) -> Vocabulary:
    """The vocabulary of a definition, kept with its remembered pre-tokens for later tasks of a worker."""
    return Vocabulary(definition)


def read_definition(file_name: str, folder: str | None = None) -> str:
    """The text of a vocabulary file; ``folder`` defaults to the environment variable TOKENIZER_DIR.

    It is read where the job starts and travels to the tasks with their code.
    """
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], file_name), encoding="utf-8") as file:
        return file.read()
