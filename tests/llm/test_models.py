"""Language identification, word model, fingerprints and licences on small made-up tables."""

from __future__ import annotations

import math
import random
from collections import Counter

import numpy as np
from tickflow.llm.fingerprints import document_fingerprints, with_next_text
from tickflow.llm.languages import code_lengths, document_languages, identify, train
from tickflow.llm.licenses import license_texts, scan_licenses


def test_letter_costs_are_probabilities():
    counts = np.random.default_rng(2).integers(0, 3, size=(5, 5, 5)) * np.random.default_rng(3).integers(0, 2, size=(5, 5, 5))
    assert np.allclose(np.exp2(-code_lengths(counts)).sum(axis=-1), 1)


def test_held_out_languages_are_recognised(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    found = document_languages(spark, sf001).where("held_out").join(docs.select("doc_id", "lang"), "doc_id").collect()
    assert sum(r.lang == r.lang_pred for r in found) / len(found) > 0.98


def test_texts_without_letters_have_no_language(spark):
    docs = spark.createDataFrame(
        [(1, "the cat", "en", 0.1), (2, "der hund", "de", 0.1), (3, None, "en", 0.1), (4, " 12 !", None, 0.1), (5, "", "de", 0.1)],
        "doc_id long, text string, lang string, score double",
    )
    found = {r.doc_id: (r.lang_pred, r.score) for r in identify(docs, train(docs)).collect()}
    assert found[1][0] == "en" and found[2][0] == "de" and {found[i] for i in (3, 4, 5)} == {("und", 0.0)}
    untrained = identify(docs, train(docs.where("false"))).collect()
    assert {r.lang_pred for r in untrained} == {"und"}


def test_copies_leave_other_texts_in_training(spark):
    rng = random.Random(6)
    texts = {k: [" ".join("".join(rng.choices(letters, k=5)) for _ in range(8)) for _ in range(40)] for k, letters in {"aa": "abcde", "bb": "vwxyz"}.items()}
    rows = [(t, k) for k, all_ in texts.items() for t in all_] + [(texts["aa"][0], "aa")] * 20000
    model = train(spark.createDataFrame(rows, "text string, lang string"), max_texts=40)
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts["aa"] + texts["bb"])], "doc_id long, text string")
    assert [r.lang_pred for r in identify(docs, model).orderBy("doc_id").collect()] == ["aa"] * 40 + ["bb"] * 40
    # The copied text teaches no more than any other.
    once = train(spark.createDataFrame(rows[:80], "text string, lang string"), max_texts=40)
    assert np.array_equal(model.bits, once.bits)


def test_fingerprints_estimate_likeness(spark, tmp_path):
    rng = random.Random(4)
    words = [f"w{i}" for i in range(400)]
    texts = [" ".join(rng.choices(words, k=60)) for _ in range(60)]
    texts += [texts[-1], None, "", "   "]
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    found = {r.doc_id: r for r in document_fingerprints(spark, str(tmp_path)).collect()}
    assert len(found) == len(texts)
    assert found[59].fingerprint == found[60].fingerprint and found[60].near_next == 1
    assert found[61].fingerprint == found[62].fingerprint == found[63].fingerprint
    plain = [found[i] for i in range(59)]
    assert np.mean([r.near_edited for r in plain]) > np.mean([r.near_next for r in plain]) + 0.15


def test_likeness_is_close_to_the_weighted_share(spark, tmp_path):
    rng = random.Random(8)
    texts = [[f"w{i}" for i in range(100, 200)]]
    for _ in range(80):
        texts.append([w if rng.random() < 0.8 else f"w{rng.randrange(200, 999)}" for w in texts[-1]])
    rows = [(i, " ".join(t)) for i, t in enumerate(texts)]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    found = {r.doc_id: r.near_next for r in document_fingerprints(spark, str(tmp_path)).collect()}
    errors = []
    for i in range(1, len(texts)):
        one, other = Counter(texts[i]), Counter(texts[i - 1])
        errors.append(found[i] - (one & other).total() / (one | other).total())
    assert np.sqrt(np.mean(np.square(errors))) < 0.06


def test_clustered_ids_are_dealt_evenly(spark):
    ids = [*range(-5, 395), *range(10**9, 10**9 + 400), 10**15]
    docs = spark.createDataFrame([(i, f"text {i}") for i in ids], "doc_id long, text string")
    rows = with_next_text(docs, 8).where("NOT visitor").collect()
    assert {r.doc_id: r.next_text for r in rows} == {i: f"text {ids[n - 1]}" for n, i in enumerate(ids)}
    assert max(Counter(r.part for r in rows).values()) < 130


def test_nearest_licence_file_counts(spark):
    mit, gpl = "x\nReleased under the MIT License.", "This work is licensed under the GNU General Public License, version 3."
    files = [
        (1, "LICENSE", mit), (2, "a/b/COPYING.txt", gpl), (3, "a/b/c/x.py", "plain text"), (4, "a/x.py", None), (5, "a/b/y.py", mit),
        (6, None, "nothing"), (7, "a/b/LICENSE", "no notice here"),
    ]
    found = scan_licenses(spark.createDataFrame(files, "doc_id long, path string, text string")).collect()
    assert {r.doc_id: (r.license, r.origin) for r in found} == {
        1: ("MIT", "notice"), 2: ("GPL-3.0-only", "notice"), 3: ("GPL-3.0-only", "directory"), 4: ("MIT", "directory"),
        5: ("MIT", "notice"), 6: (None, None), 7: ("GPL-3.0-only", "directory"),
    }


def test_usual_licence_statements_are_recognised(spark):
    texts = license_texts()
    comment = lambda text: "".join(f"# {line}\n" for line in text.split("\n")) + "import os\nprint(os.name)\n"
    apache = 'Copyright 2020 Some Body\n\nLicensed under the Apache License, Version 2.0 (the "License");\nyou may not use this file except in compliance with the License.\nYou may obtain a copy of the License at\n\n    http://www.apache.org/licenses/LICENSE-2.0'
    gpl = "This program is free software: you can redistribute it and/or modify\nit under the terms of the GNU General Public License as published by\nthe Free Software Foundation, either version 3 of the License, or\n(at your option) any later version."
    expected = [
        ("// SPDX-License-Identifier: MIT\nint x;", "MIT"), ("/* SPDX-License-Identifier: Apache-2.0 */", "Apache-2.0"),
        ("# SPDX-License-Identifier: MIT OR Apache-2.0", "MIT OR Apache-2.0"),
        ("This project is licensed under the MIT License - see the LICENSE file for details.", "MIT"),
        ("Licensed under CC BY 4.0.", "CC-BY-4.0"), ("Licensed under CC BY-NC 4.0.", "CC-BY-NC-4.0"),
        ("Fast maps. Released under the MIT License. Patches are welcome.", "MIT"),
        ("# Maps\n\nFast maps for everybody.\n\n" + texts["MIT"], "MIT"),
        (comment(apache), "Apache-2.0"), (comment(gpl), "GPL-3.0-or-later"),
        ("Licensed under the Private License, Version 2.0.", None), ("A license to drive is needed in most countries.", None),
        *[("Copyright (c) 2019 Some Body\n\n" + text, name) for name, text in texts.items()],
    ]
    files = [(i, f"{i}/x", text) for i, (text, _) in enumerate(expected)]
    found = {r.doc_id: r.license for r in scan_licenses(spark.createDataFrame(files, "doc_id long, path string, text string")).collect()}
    assert [found[i] for i in range(len(files))] == [name for _, name in expected]
