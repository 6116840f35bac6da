"""Near-duplicate lines, documents and embeddings against brute force, on made-up rows."""

from __future__ import annotations

import random

import numpy as np
import pytest

from tickflow.llm import shared_shingles
from tickflow.llm.components import connected_components
from tickflow.llm.near_vectors import near_vectors
from tickflow.llm.repeated_lines import drop_repeated_lines


def reached(ids, linked):
    """Smallest id that each id reaches, by repeated lowering."""
    root = {i: i for i in ids}
    changed = True
    while changed:
        changed = False
        for a, b in linked:
            low = min(root[a], root[b])
            changed |= root[a] != low or root[b] != low
            root[a] = root[b] = low
    return root


def test_components_of_a_long_chain(spark):
    links = [(i, i + 1) for i in range(1, 60)] + [(100, 101), (7, 7)]
    found = {r.id: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {**{i: 1 for i in range(1, 61)}, 100: 100, 101: 100}


def test_lines_within_one_word_edit_go(spark):
    line = "one two three four five six"
    texts = [
        line, "ONE  two three\tfour five six", "one two three four 5 six", "one two three four five", "zero " + line,
        "one 2 three four 5 six", "a b", "a c", "a b", None, "", "  \n\nnew words here\n",
    ]
    docs = spark.createDataFrame([(i, t, i, "x") for i, t in enumerate(texts)], "doc_id long, text string, kept int, row string")
    found = {r.doc_id: r for r in drop_repeated_lines(docs, removed_column="removed").collect()}
    # Number 5 is two edits from the first line; the one that it is near to goes itself.
    kept = {0, 5, 6, 7, 9, 10, 11}
    assert {i for i, r in found.items() if r.removed == 0} == kept
    assert all(found[i].text == texts[i] and found[i].kept == i for i in kept)
    assert drop_repeated_lines(docs.where("false")).columns == docs.columns


@pytest.mark.parametrize("block", [1024, 8])
def test_similar_documents_equal_brute_force(spark, monkeypatch, block):
    monkeypatch.setattr(shared_shingles, "BLOCK_ROWS", block)
    rng = random.Random(3)
    word = lambda: rng.choice("abcdefghijklmnop") + rng.choice("aeiou") + rng.choice("rstlmn")
    texts: list[str | None] = [None, "", " ", "one", "One", "one two", "x " * 50, "x " * 3000]
    for size in (12, 40, 200):
        base = [word() for _ in range(size)]
        for _ in range(25):
            copy = list(base)
            for _ in range(rng.randrange(max(2, size // 20))):
                copy[rng.randrange(size)] = word()
            texts.append(" ".join(copy))
    sets = []
    for text in texts:
        words = (text or "").lower().split()
        sets.append({tuple(words[i : i + 3]) for i in range(max(1, len(words) - 2))} if words else set())
    pairs = [
        (i, j) for i, a in enumerate(sets) for j in range(i) if a and sets[j] and 100 * len(a & sets[j]) >= 90 * len(a | sets[j])
    ]
    expected = reached(range(len(texts)), pairs)
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, component_id int")
    rows = shared_shingles.similar_documents(docs, percent=90, shingle_words=3).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in rows} == {i: (len(s), expected[i]) for i, s in enumerate(sets)}


def test_pages_of_one_template_do_not_meet(spark, monkeypatch):
    """Made-up pages with the same frame and a fifth of their own text, each twice, and one near copy."""
    rng = random.Random(8)
    frame = [f"frame{i}" for i in range(400)]
    own = lambda: [f"own{rng.randrange(10**9)}" for _ in range(100)]
    pages = [" ".join(frame[:200] + own() + frame[200:]) for _ in range(300)]
    texts = [*pages, *pages, pages[7].replace("frame9 ", "other ")]
    candidates = []
    components = shared_shingles.connected_components
    monkeypatch.setattr(shared_shingles, "connected_components", lambda links: candidates.append(links.count()) or components(links))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: r.component_id for r in shared_shingles.similar_documents(docs, percent=90, shingle_words=3).collect()}
    assert found == {i: i % 300 for i in range(600)} | {600: 7}
    # Without the second pass all 300 pages stay, with some 2,700 links between them.
    assert candidates[0] <= 3


def test_near_vectors_equal_brute_force(spark):
    rng = np.random.default_rng(5)
    base = rng.normal(size=(6, 16))
    vectors = [(base[i % 6] + 0.12 * rng.normal(size=16)).tolist() for i in range(90)]
    rows = [(i, v, i % 2) for i, v in enumerate(vectors)] + [(90 + i, vectors[0], 0) for i in range(5)]
    odd = [None, [], [0.0] * 16, [float("nan")] + [1.0] * 15, [None] + [1.0] * 15, vectors[0][:8]]
    rows += [(200 + i, v, 0) for i, v in enumerate(odd)] + [(300, vectors[0], None)]
    found = {r.vec_id: r for r in near_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")).collect()}
    good = [(i, np.array(v, dtype=np.float32).astype(float), k) for i, v, k in rows if i < 200]
    cosine = lambda a, b: a @ b / np.sqrt((a @ a) * (b @ b))
    pairs = [(i, j) for i, a, k in good for j, b, m in good if j < i and k == m and cosine(a, b) >= 0.93]
    expected = reached([r[0] for r in rows], pairs)
    assert len(found) == len(rows)
    for i, row in found.items():
        assert row.component_id == expected[i] and row.kept == (expected[i] == i)
        assert row.n_links == sum(i in pair for pair in pairs)


def test_a_line_goes_only_if_a_near_line_stays(spark):
    """Made-up lines against deciding one after another: chains of edits, insertions, groups that differ in one place."""
    rng = random.Random(4)
    lines = [[f"w{j}" if j >= i else f"v{j}" for j in range(12)] for i in range(13)]
    for _ in range(150):
        line = [rng.choice("ab") for _ in range(rng.randint(4, 8))]
        lines.append(line + ["tail", "of", "line"] * rng.randint(0, 1))
    lines += [["page", str(i), "of", "the", "big", "book"] for i in range(60)]

    def near(one, other):
        if len(one) == len(other):
            return one == other or (sum(a != b for a, b in zip(one, other)) == 1 and len(one) >= 5)
        short, long = sorted((one, other), key=len)
        return len(long) == len(short) + 1 and len(short) >= 5 and any(long[:i] + long[i + 1 :] == short for i in range(len(long)))

    kept: list[tuple[int, list[str]]] = []
    for place, line in enumerate(lines):
        if not any(near(line, other) for _, other in kept):
            kept.append((place, line))
    docs = spark.createDataFrame([(i, " ".join(line)) for i, line in enumerate(lines)], "doc_id long, text string")
    found = {r.doc_id for r in drop_repeated_lines(docs).where("text != ''").collect()}
    assert found == {place for place, _ in kept}
    assert {0, 2, 4, 12} <= found
