"""Language identification by prediction by partial matching.

Each language has a tree of byte contexts of varying length. A byte seen in a
context costs its share there; one not seen costs the context's escape
probability and then its cost in the next shorter context, in which bytes the
longer context has seen are left out. The statistics are frozen after
training, so the exact cost of any byte after any context is one number, and
the tree is kept as a flat table of costs per language. A text's language is
the one that encodes the whole text in the fewest bits.

Trees are fitted on a sample of different labelled texts whose expected size
per language is ``max_texts``; copies count once. A-Z count as a-z. The commonest bytes of the sample
are told apart, the others share one class.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickflow.llm.text_arrays import chunks, text_bytes
from tickflow.sources.tables import read_table

#: Result for texts without letters.
UNDETERMINED = "und"
#: Bytes before the one that is predicted.
ORDER = 3
#: Byte classes: the commonest bytes, and one for all others.
CLASSES = 40

#: Lower-case letter of every byte.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


@dataclass(frozen=True)
class LanguageModel:
    """Languages, the class of every byte, and per language the bits of each run of classes."""

    languages: tuple[str, ...]
    byte_class: np.ndarray
    bits: np.ndarray


def code_lengths(counts: np.ndarray) -> np.ndarray:
    """Bits of the last symbol after the symbols before it; ``counts`` has one axis per symbol."""
    size = counts.shape[0]
    share = np.full(size, 1 / size)
    for order in range(counts.ndim):
        seen = counts.sum(axis=tuple(range(counts.ndim - 1 - order))).astype(np.float64)
        total = seen.sum(axis=-1, keepdims=True)
        kinds = (seen > 0).sum(axis=-1, keepdims=True)
        left = 1 - np.where(seen > 0, share, 0).sum(axis=-1, keepdims=True)
        escape = np.where(kinds < size, kinds, 0) / np.maximum(total + np.where(kinds < size, kinds, 0), 1)
        own = seen / np.maximum(total + np.where(kinds < size, kinds, 0), 1)
        backed = escape * share / np.maximum(left, 1e-12)
        share = np.where(total == 0, share, np.where(seen > 0, own, backed))
    return -np.log2(share)


def symbol_runs(data: np.ndarray, offsets: np.ndarray, classes: int, order: int) -> np.ndarray:
    """For each symbol, the number of the run that it ends; before a text stands class 0."""
    runs = data.astype(np.int64)
    heads = offsets[:-1]
    for back in range(1, order + 1):
        earlier = np.zeros(len(data), dtype=np.int64)
        earlier[back:] = data[:-back] if len(data) > back else 0
        for skip in range(back):
            places = heads[heads + skip < offsets[1:]] + skip
            earlier[places] = 0
        runs += earlier * classes**back
    return runs


def byte_classes(runs: np.ndarray, counts: np.ndarray, classes: int) -> np.ndarray:
    """A class of its own for each of the commonest bytes; all others share the last one."""
    common = np.bincount(runs & 255, weights=counts, minlength=256)
    common[0] = 0
    order = np.argsort(-common, kind="stable")[: classes - 2]
    known = order[common[order] > 0]
    byte_class = np.full(256, classes - 1, dtype=np.uint8)
    byte_class[known] = np.arange(1, len(known) + 1)
    byte_class[0] = 0
    return byte_class


def class_runs(runs: np.ndarray, byte_class: np.ndarray, classes: int, order: int) -> np.ndarray:
    """Runs of bytes as runs of their classes."""
    places = np.zeros(len(runs), dtype=np.int64)
    for back in range(order + 1):
        places += byte_class[(runs >> (8 * back)) & 255].astype(np.int64) * classes**back
    return places


def train(labelled: DataFrame, max_texts: int = 2000, text_column: str = "text", label_column: str = "lang") -> LanguageModel:
    """Fit one context tree per label; rows with a null text or label teach nothing.

    The sample is drawn by a hash of the text from the different texts of each
    label, so equal tables give equal models and copies displace no other text.
    """
    rows = labelled.select(F.col(text_column).alias("text"), F.col(label_column).alias("label")).where(
        "text IS NOT NULL AND label IS NOT NULL"
    )
    sizes = {r["label"]: r["n"] for r in rows.groupBy("label").agg(F.count_distinct(F.xxhash64("text")).alias("n")).collect()}
    if not sizes:
        return LanguageModel((), np.zeros(256, dtype=np.uint8), np.zeros((0, 0), dtype=np.float32))
    languages = tuple(sorted(sizes))
    number = {language: i for i, language in enumerate(languages)}

    shares = F.create_map(*[F.lit(x) for k in languages for x in (k, min(1.0, max_texts / sizes[k]))])
    draw = F.pmod(F.xxhash64("text"), F.lit(1 << 30)) / float(1 << 30)
    sample = rows.where(draw < shares[F.col("label")]).distinct()

    def count_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches, "text"):
            data, offsets = text_bytes(batch.column("text"))
            runs = symbol_runs(LOWER[data], offsets, 256, ORDER)
            label = np.array([number[x] for x in batch.column("label").to_pylist()], dtype=np.int64)
            runs += np.repeat(label, np.diff(offsets)) << 32
            found, counts = np.unique(runs, return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(counts)], ["run", "n"])

    counted = sample.mapInArrow(count_runs, "run long, n long").groupBy("run").agg(F.sum("n").alias("n")).toPandas()
    runs, counts = counted["run"].to_numpy(np.int64), counted["n"].to_numpy(np.int64)

    byte_class = byte_classes(runs, counts, CLASSES)
    places = class_runs(runs, byte_class, CLASSES, ORDER)
    bits = [
        code_lengths(
            np.bincount(places[runs >> 32 == i], weights=counts[runs >> 32 == i], minlength=CLASSES ** (ORDER + 1))
            .reshape((CLASSES,) * (ORDER + 1))
        ).ravel()
        for i in range(len(languages))
    ]
    return LanguageModel(languages, byte_class, np.array(bits, dtype=np.float32))


def identify(docs: DataFrame, model: LanguageModel, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The likeliest language of every whole text: doc_id, lang_pred and score.

    ``score`` is the language's share of the probability that all languages
    give the text. A text that is null or has no letters, or any text where no
    language was learned, is ``und`` with score 0. Of equally likely languages
    the first by name is taken. Other columns are left out of the result.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        names = np.array([*known.languages, UNDETERMINED], dtype=object)
        classes = known.byte_class[LOWER]
        for batch in chunks(batches, "text"):
            data, offsets = text_bytes(batch.column("text"))
            has_letters = batch.column("has_letters").to_numpy(zero_copy_only=False).astype(bool)
            best = np.full(batch.num_rows, len(known.languages))
            score = np.zeros(batch.num_rows)
            filled = np.flatnonzero(np.diff(offsets) > 0)
            if len(filled) and known.languages:
                runs = symbol_runs(classes[data], offsets, CLASSES, ORDER)
                bits = np.array([np.add.reduceat(table[runs], offsets[filled], dtype=np.float64) for table in known.bits])
                best[filled] = bits.argmin(axis=0)
                score[filled] = 1 / np.exp2(np.maximum(bits.min(axis=0) - bits, -1000)).sum(axis=0)
            best[~has_letters] = len(known.languages)
            score[~has_letters] = 0
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(names[best], pa.string()), pa.array(score)],
                ["doc_id", "lang_pred", "score"],
            )

    letters = F.coalesce(F.col(text_column).rlike(r"\p{L}"), F.lit(False))
    rows = docs.select(F.col(id_column).alias("doc_id"), F.col(text_column).alias("text"), letters.alias("has_letters"))
    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(predict, f"doc_id {kind}, lang_pred string, score double")


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predict every document's language; a quarter of the documents is held out of training to measure accuracy."""
    docs = read_table(spark, tables_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    model = train(docs.where(~held_out))
    return identify(docs, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
