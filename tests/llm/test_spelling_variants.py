"""Spelling variants against comparing every two words, on small made-up vocabularies."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest

from tickflow.llm.one_edit import Window, one_edit_pairs
from tickflow.llm.spelling_variants import count_words, group_variants, letter_runs, spelling_variants


def is_near(one: str, other: str) -> bool:
    if len(one) == len(other):
        return sum(a != b for a, b in zip(one, other)) == 1
    short, long = sorted((one, other), key=len)
    return len(long) == len(short) + 1 and any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


def variants_by_hand(counts: dict[str, int], times: int = 10) -> dict[str, tuple]:
    near = {w: [x for x in counts if is_near(w, x)] for w in counts}
    best = {w: min(x, key=lambda o: (-counts[o], o)) for w, x in near.items() if x}
    form = {w: b for w, b in best.items() if counts[b] >= times * counts[w]}

    def root(word: str) -> str:
        return root(form[word]) if word in form else word

    return {w: (form.get(w), root(w), n, len(near[w]), counts.get(form.get(w))) for w, n in counts.items()}


def rows_of(frame) -> dict[str, tuple]:
    return {r.word: (r.form, r.root, r.n, r.n_near, r.form_n) for r in frame.collect()}


@pytest.mark.parametrize("length", [3, 6, 7])
def test_composition_finds_every_near_pair_once(length):
    rng = random.Random(length)
    for size in (1, 2, 30, 150):
        words = sorted({"".join(rng.choices("abÿ", k=length + rng.randint(0, 1))) for _ in range(size)})
        rng.shuffle(words)
        letters = np.zeros((len(words), length + 1), dtype=np.uint8)
        for row, word in enumerate(words):
            letters[row, : len(word)] = list(word.encode("latin-1"))
        found = []
        for window in (Window(length, 0, 2), Window(length, 2, length + 1)):
            found += zip(*one_edit_pairs(letters, np.array([len(w) for w in words]), window))
        expected = [(i, j) for i, a in enumerate(words) for j, b in enumerate(words)
                    if is_near(a, b) and min(len(a), len(b)) == length]
        assert sorted(map(tuple, found)) == sorted(expected)


@pytest.mark.parametrize("group_words", [4, 100_000])
def test_forms_and_roots_equal_comparing_all_words(spark, group_words):
    """With four words to a group, windows narrow to a single place for the many words that begin alike."""
    rng = random.Random(1)
    words = {"samebeginning" + "".join(rng.choices("abc", k=rng.randint(3, 5))) for _ in range(250)}
    words |= {"".join(rng.choices("xyzÿ", k=rng.randint(7, 8))) for _ in range(250)} | {"a" * n for n in range(7, 40)}
    counts = {w: 10 ** rng.randint(0, 4) for w in sorted(words)}
    frame = spark.createDataFrame(list(counts.items()), "word string, n long")
    assert rows_of(group_variants(frame, group_words=group_words)) == variants_by_hand(counts)


def test_words_of_odd_texts(spark):
    # Made-up texts: capitals beyond A-Z stay, digits and other scripts separate words.
    texts = [None, "", "Separate sEPARATE seperate", "ÀÉÎÕÜÑÇ àéîõüñç ÀÉÎÕÜÑÇ", "separate漢separate9separate_separate", "x" * 30,
             "separate " * 300_000, "x" * 30]
    docs = spark.createDataFrame([(t, "other", 5) for t in texts], "text string, word string, n int")
    counts = {r.word: r.n for r in count_words(docs).collect()}
    assert counts == {"separate": 300_006, "ÀÉÎÕÜÑÇ": 2, "x" * 30: 2}
    found = rows_of(spelling_variants(docs, min_count=1))
    assert found["seperate"] == ("separate", "separate", 1, 1, 300_006) and found["separate"][:2] == (None, "separate")


def test_slices_keep_words_whole():
    text = "abc " * 700_000
    assert Counter(w for runs in letter_runs(text) for w in runs) == {b"abc": 700_000}


def test_empty_table(spark):
    assert spelling_variants(spark.createDataFrame([], "text string")).collect() == []
