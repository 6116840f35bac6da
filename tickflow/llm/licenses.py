"""Find the licence of every file: from the file itself, else from the nearest directory above it.

An SPDX tag names its licence. Otherwise whole files are compared with the full
texts of common licences, and lines, sentences and paragraphs with usual
notices, by the cosine of TF-IDF vectors; document frequencies come from all
files. A notice also has to hold every word that tells its licence and version
from others, since one version's notice is nearly the same as the next one's.
Licence files lend their licence to their directory, and a file without a
licence takes it from the nearest directory at or above its own, by a join on
directory paths. Everything is built from DataFrame functions.
"""

from __future__ import annotations

import re
from collections import Counter
from importlib.resources import files as package_files
from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickflow.sources.storage import cut_lineage

#: Ways to name a licence in a notice, by SPDX licence identifier.
NAMES = {
    "MIT": ["the MIT License"],
    "Apache-2.0": ["the Apache License, Version 2.0", "Apache 2.0"],
    "BSD-2-Clause": ["the BSD 2-Clause License", "the Simplified BSD License"],
    "BSD-3-Clause": ["the BSD 3-Clause License", "the New BSD License"],
    "ISC": ["the ISC License"],
    "MPL-2.0": ["the Mozilla Public License, v. 2.0", "the Mozilla Public License 2.0", "MPL 2.0"],
    "BSL-1.0": ["the Boost Software License, Version 1.0"],
    "CC0-1.0": ["CC0 1.0", "CC0"],
    "Unlicense": ["the Unlicense"],
}
for _id, _name, _short, _versions in (
    ("GPL", "GNU General Public License", "GPL", ("2", "3")),
    ("LGPL", "GNU Lesser General Public License", "LGPL", ("2.1", "3")),
    ("AGPL", "GNU Affero General Public License", "AGPL", ("3",)),
):
    for _v in _versions:
        _full = _v if "." in _v else f"{_v}.0"
        _ways = [f"the {_name}, version {_v}", f"the {_name} v{_v}", f"{_short}v{_v}", f"{_short} v{_v}", f"{_short} {_full}"]
        NAMES[f"{_id}-{_full}-only"] = _ways
        NAMES[f"{_id}-{_full}-or-later"] = [f"{way} or later" for way in _ways]
for _parts, _v in product(
    ({"BY": "Attribution"}, {"BY": "Attribution", "SA": "ShareAlike"}, {"BY": "Attribution", "ND": "NoDerivatives"},
     {"BY": "Attribution", "NC": "NonCommercial"}, {"BY": "Attribution", "NC": "NonCommercial", "SA": "ShareAlike"},
     {"BY": "Attribution", "NC": "NonCommercial", "ND": "NoDerivatives"}),
    ("2.0", "2.5", "3.0", "4.0"),
):
    NAMES[f"CC-{'-'.join(_parts)}-{_v}"] = [f"CC {'-'.join(_parts)} {_v}", f"Creative Commons {'-'.join(_parts.values())} {_v}"]

#: Usual notices around a name.
PHRASES = (
    "Licensed under {}.", "Released under {}.", "License: {}", "Distributed under the terms of {}.",
    "This project is licensed under {} - see the LICENSE file for details.",
)
_GNU = (
    "This program is free software; you can redistribute it and/or modify it under the terms of {} as published by the "
    "Free Software Foundation; either version {} of the License, or (at your option) any later version."
)
#: Headers and single passages of licences, with the words that a passage must share.
HEADERS = [
    ("Apache-2.0", "apache 2.0", 'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License. You may obtain a copy of the License at'),
    ("MPL-2.0", "mozilla 2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("GPL-2.0-or-later", "gnu 2 later", _GNU.format("the GNU General Public License", "2")),
    ("GPL-3.0-or-later", "gnu 3 later", _GNU.format("the GNU General Public License", "3")),
    ("LGPL-2.1-or-later", "gnu lesser 2.1 later", _GNU.format("the GNU Lesser General Public License", "2.1")),
    ("LGPL-3.0-or-later", "gnu lesser 3 later", _GNU.format("the GNU Lesser General Public License", "3")),
    ("AGPL-3.0-or-later", "gnu affero 3 later", _GNU.format("the GNU Affero General Public License", "3")),
    ("MIT", "permission deal sublicense", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:"),
    ("ISC", "permission fee", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies."),
    ("BSD-3-Clause", "redistribution binary", "Redistribution and use in source and binary forms, with or without modification, are permitted."),
]
#: Names of files whose notice holds for their directory.
LICENSE_FILES = r"(?i)^(licen[cs]e|copying|notice)([.-].*)?$"

#: Terms that occur in any text; they are left out of all vectors.
STOP_TERMS = ("a", "and", "are", "in", "is", "of", "or", "the", "this", "to", "under", "with", "without")
#: Terms in the names of many licences; they tell none from another.
_SHARED_TERMS = {*STOP_TERMS, "license", "public", "general", "software", "version", "v", "creative", "commons"}

_TERM = r"[\p{L}\p{N}]+(?:\.[\p{N}]+)?"
#: Every notice and licence text has one of these.
_MENTION = r"(?i)licen[cs]|permission|redistribution|gpl|\bmpl\b|\bcc0\b|\bcc[ -]by\b|creative commons|\bapache\b"
_SPDX = r"(?i:SPDX-License-Identifier):[ \t]*(\(*[\w.+-]+\)*(?:[ \t]+(?:AND|OR|WITH)[ \t]+\(*[\w.+-]+\)*)*)"
_COPYRIGHT = r"(?i)(?:copyright|©)\s*(?:\(c\)|©|\d{4})[^\n.]*"
_SENTENCE_END = r"(?<=[.;:!?])(?<!\s\p{L}\.)\s+"
_PARAGRAPH_END = r"\n[^\p{L}\p{N}\n]*\n"


def _terms(text: str) -> list[str]:
    return [t for t in re.findall(r"[^\W_]+(?:\.\d+)?", text.lower()) if t not in STOP_TERMS]


def license_texts() -> dict[str, str]:
    """Full licence texts by SPDX licence identifier."""
    texts = {p.name.removesuffix(".txt"): p.read_text("utf-8") for p in package_files("tickflow.llm").joinpath("license_texts").iterdir()}
    # But for one section the Affero licence differs from the GPL only in its name.
    texts["AGPL-3.0-only"] = re.sub(r"(?i)GNU General Public", "GNU Affero General Public", texts["GPL-3.0-only"])
    return texts


def template_terms() -> list[tuple[int, str, bool, str, int, bool]]:
    """Terms of all templates: number, licence, whether it is a full text, term, count, and whether a passage must have it."""
    templates = [(name, True, text, set()) for name, text in sorted(license_texts().items())]
    templates += [(name, False, text, set(needed.split())) for name, needed, text in HEADERS]
    for name, ways in NAMES.items():
        for way, phrase in product(ways, PHRASES):
            templates.append((name, False, phrase.format(way), set(_terms(way)) - _SHARED_TERMS))
    return [
        (i, name, full, term, n, term in needed)
        for i, (name, full, text, needed) in enumerate(templates)
        for term, n in Counter(_terms(text)).items()
    ]


def term_frequencies(files: DataFrame) -> DataFrame:
    """In how many files each term occurs: term, found."""
    terms = F.explode(F.array_distinct(F.regexp_extract_all(F.lower("text"), F.lit(_TERM), 0)))
    return files.select(terms.alias("term")).groupBy("term").agg(F.count("*").alias("found"))


def passages(files: DataFrame) -> DataFrame:
    """Whole texts, and their paragraphs, sentences and lines, that may speak of a licence: doc_id, passage, full, text."""
    text = F.regexp_replace("text", _COPYRIGHT, "")
    paragraphs = F.split(text, _PARAGRAPH_END)
    sentences = F.flatten(F.transform(paragraphs, lambda p: F.split(p, _SENTENCE_END)))
    parts = F.array_distinct(F.concat(F.split(text, "\n"), sentences, paragraphs))
    parts = F.transform(F.filter(parts, lambda p: p.rlike(_MENTION)), lambda p: F.struct(F.lit(False).alias("full"), p.alias("text")))
    whole = F.array(F.struct(F.lit(True).alias("full"), text.alias("text")))
    return files.where(F.col("text").rlike(_MENTION)).select("doc_id", F.posexplode(F.concat(whole, parts)).alias("passage", "part")).select(
        "doc_id", "passage", "part.*"
    )


def own_licenses(files: DataFrame, threshold: float, text_threshold: float) -> DataFrame:
    """The licence of every file that states one: doc_id, license, score."""
    spark = files.sparkSession
    found = cut_lineage(term_frequencies(files))
    idf = F.log((1.0 + files.count()) / (1.0 + F.coalesce("found", F.lit(0)))) + 1
    value = (1 + F.log("n")) * idf

    templates = spark.createDataFrame(template_terms(), "notice int, license string, full boolean, term string, n long, needed boolean")
    templates = templates.join(found, "term", "left").withColumn("weight", value).drop("found", "n")
    lengths = templates.groupBy("notice").agg(
        F.sqrt(F.sum(F.col("weight") * F.col("weight"))).alias("length"), F.count_if("needed").alias("needs")
    )
    # The templates are a fixed list.
    templates = templates.join(lengths, "notice").withColumn("weight", F.col("weight") / F.col("length"))
    templates = templates.groupBy("term", "full").agg(F.collect_list(F.struct("license", "notice", "needs", "weight", "needed")).alias("notices"))
    templates = F.broadcast(cut_lineage(templates))

    terms = passages(files).select("doc_id", "passage", "full", F.explode(F.regexp_extract_all(F.lower("text"), F.lit(_TERM), 0)).alias("term"))
    counts = terms.where(~F.col("term").isin(*STOP_TERMS)).groupBy("doc_id", "passage", "full", "term").agg(F.count("*").alias("n"))
    weighted = counts.join(found, "term", "left").select("doc_id", "passage", "full", "term", value.alias("value"))
    # A passage's product with itself, under no notice, is its squared length; so its terms are summed once for both.
    itself = F.array(F.struct(*[F.lit(None).alias(c) for c in ("license", "notice", "needs")], F.col("value").alias("weight"), F.lit(False).alias("needed")))
    partners = F.when(F.col("notices").isNull(), itself).otherwise(F.concat(itself, "notices"))
    products = weighted.join(templates, ["term", "full"], "left").select("doc_id", "passage", "full", "value", F.inline(partners))
    products = products.groupBy("doc_id", "passage", "full", "license", "notice", "needs").agg(
        F.sum(F.col("value") * F.col("weight")).alias("product"), F.count_if("needed").alias("held")
    )
    products = cut_lineage(products.where("notice IS NULL OR held = needs"))
    norms = products.where("notice IS NULL").select("doc_id", "passage", F.sqrt("product").alias("norm"))
    scores = products.where("notice IS NOT NULL").join(norms, ["doc_id", "passage"])
    scores = scores.select("doc_id", "license", F.least(F.col("product") / F.col("norm"), F.lit(1.0)).alias("score"), F.when(F.col("full"), 1).otherwise(2).alias("rank"))
    scores = scores.where(F.col("score") >= F.when(F.col("rank") == 1, text_threshold).otherwise(threshold))

    tag = F.regexp_extract("text", _SPDX, 1)
    tagged = files.where(tag != "").select("doc_id", tag.alias("license"), F.lit(1.0).alias("score"), F.lit(0).alias("rank"))
    best = F.min_by(F.struct("license", "score"), F.struct("rank", -F.col("score"), "license"))
    return scores.union(tagged).groupBy("doc_id").agg(best.alias("best")).select("doc_id", "best.*")


def directory(path: Column) -> Column:
    """The part of a path before its last slash; the root is the empty text."""
    return F.regexp_replace(path, r"/?[^/]*$", "")


def scan_licenses(files: DataFrame, threshold: float = 0.6, text_threshold: float = 0.85) -> DataFrame:
    """The licence of every file.

    ``files`` has doc_id (unique), path (parts divided by slashes) and text.
    Returns doc_id, path, license, score (cosine of the notice or text it rests
    on, 1 for SPDX tags) and origin: ``notice`` in the file itself, or
    ``directory``. In a file its first SPDX tag counts, as written; then a full
    licence text (from ``text_threshold`` on), then the best notice (from
    ``threshold`` on). A file without
    either has nulls there. Null texts have no notice; files with a null path
    inherit nothing. Of several licence files in a directory the best score
    counts, then the first licence by name. Other columns are left out.
    """
    own = own_licenses(files.select("doc_id", "text"), threshold, text_threshold)
    places = files.select("doc_id", "path", directory(F.col("path")).alias("directory"))
    named = places.where(F.regexp_extract("path", r"[^/]*$", 0).rlike(LICENSE_FILES)).join(own, "doc_id")
    first = Window.partitionBy("directory").orderBy(F.desc("score"), "license")
    lent = named.withColumn("place", F.row_number().over(first)).where("place = 1").select(
        F.col("directory").alias("above"), F.col("license").alias("lent"), F.col("score").alias("lent_score")
    )
    # Each directory with all directories above it, from the root down.
    parts = F.split("directory", "/")
    above = F.transform(F.sequence(F.lit(0), F.size(parts)), lambda n: F.array_join(F.slice(parts, 1, n), "/"))
    directories = places.select("directory").where("directory IS NOT NULL").distinct()
    near = directories.select("directory", F.posexplode(F.array_distinct(above)).alias("depth", "above")).join(lent, "above")
    deepest = Window.partitionBy("directory").orderBy(F.desc("depth"))
    near = near.withColumn("place", F.row_number().over(deepest)).where("place = 1").select("directory", "lent", "lent_score")
    return (
        places.join(own, "doc_id", "left")
        .join(near, "directory", "left")
        .select(
            "doc_id",
            "path",
            F.coalesce("license", "lent").alias("license"),
            F.coalesce("score", "lent_score").alias("score"),
            F.when(F.col("license").isNotNull(), "notice").when(F.col("lent").isNotNull(), "directory").alias("origin"),
        )
    )
