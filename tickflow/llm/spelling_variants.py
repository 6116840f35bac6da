"""Groups of spelling variants: each rare word with the common word one edit away.

A word is a maximal run of Latin letters, with A-Z counted as a-z. Words that
are long and frequent enough form the vocabulary. Two words are near if one
inserted, deleted or replaced letter makes them equal. A word's form is its
near word with the largest count, if that is many times the word's own; the
first in code-point order among equals. Its root is what forms lead to in the
end.

Near words agree outside a window around their first differing letter, so the
vocabulary is dealt to tasks by the letters outside; there an acceptor of the
words is composed with one edit and itself (see ``one_edit``). Windows
narrow where too many words agree, down to a single place, where an alphabet
bounds the group. So no part of the vocabulary is compared pair by pair.

Null and empty texts have no words, repeated rows count again, and an empty
table gives an empty result. Texts of any length are read in slices. Only the
text column is used, whatever the others are named.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickflow.llm.groups_in_order import groups
from tickflow.llm.one_edit import Window, one_edit_pairs
from tickflow.llm.text_arrays import chunks
from tickflow.llm.token_ids import texts_of
from tickflow.sources.storage import cut_lineage

#: Letters of a text that are split at once.
SLICE = 1 << 20

#: Different words a task counts before it hands its counts on.
HELD_WORDS = 1 << 19

#: Words that may agree outside a window before the window is halved.
GROUP_WORDS = 1 << 17

# Letters are A-Z, a-z and all code points from U+00C0 to U+00FF.
_LETTERS = bytes(b if b >= 0xC0 or 65 <= b <= 90 or 97 <= b <= 122 else 32 for b in range(256))


def letter_runs(text: str) -> Iterator[list[bytes]]:
    """Runs of letters of a text in order, in Latin-1 with A-Z lower-cased, some at a time."""
    data = text.encode("latin-1", "replace").translate(_LETTERS).lower()
    start = 0
    while start < len(data):
        end = data.find(b" ", start + SLICE)
        end = end if end >= 0 else len(data)
        yield data[start:end].split()
        start = end


def count_words(docs: DataFrame, text_column: str = "text", min_letters: int = 7, min_count: int = 2) -> DataFrame:
    """Words of at least ``min_letters`` letters that occur ``min_count`` times or more: word, n."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[bytes] = Counter()

        def counted() -> pa.RecordBatch:
            kept = {w.decode("latin-1"): n for w, n in counts.items() if len(w) >= min_letters}
            return pa.RecordBatch.from_arrays(
                [pa.array(list(kept), pa.string()), pa.array(list(kept.values()), pa.int64())], ["word", "n"]
            )

        for batch in chunks(batches, "text"):
            for text in texts_of(batch):
                for runs in letter_runs(text):
                    counts.update(runs)
                    if len(counts) > HELD_WORDS:
                        yield counted()
                        counts.clear()
        yield counted()

    parts = docs.select(F.col(text_column).alias("text")).mapInArrow(count, "word string, n long")
    return parts.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= min_count)


def _keyed(rows: DataFrame) -> DataFrame:
    """Add ``key``, which words share that agree in all letters outside the window."""
    right = F.greatest(F.lit(0), F.col("length") - F.col("end"))
    outside = F.xxhash64(
        "length", "begin", "end", F.substring("word", F.lit(1), F.col("begin")), F.when(right > 0, F.right("word", right))
    )
    return rows.withColumn("key", outside)


def _window(length: Column, begin: Column, end: Column) -> Column:
    return F.struct(length.cast("int").alias("length"), begin.cast("int").alias("begin"), end.cast("int").alias("end"))


def _in_windows(vocabulary: DataFrame, min_letters: int, group_words: int) -> DataFrame:
    """Every word in the windows of its length and of one letter less, narrowed until groups are small."""
    letters, length = F.length("word"), F.col("length")
    lengths = F.filter(F.array(letters, letters - 1), lambda n: n >= min_letters)
    middle = F.floor((length + 1) / 2)
    halves = F.inline(F.array(_window(length, F.lit(0), middle), _window(length, middle, length + 1)))
    each = vocabulary.select("word", "n", F.explode(lengths).alias("length"))
    waiting, ready = _keyed(each.select("word", "n", halves)), []
    while True:
        crowded = waiting.where(F.col("end") - F.col("begin") > 1).groupBy("key").count()
        crowded = cut_lineage(crowded.where(F.col("count") > group_words).select("key"))
        if crowded.isEmpty():
            return reduce(DataFrame.unionByName, [*ready, waiting])
        # One key at most for every ``group_words`` rows, so the keys stay small next to the rows.
        ready.append(waiting.join(F.broadcast(crowded), "key", "left_anti"))
        middle = F.floor((F.col("begin") + F.col("end")) / 2)
        halves = F.inline(F.array(_window(length, F.col("begin"), middle), _window(length, middle, F.col("end"))))
        waiting = cut_lineage(_keyed(waiting.join(F.broadcast(crowded), "key", "left_semi").select("word", "n", halves)))


def _letter_rows(column: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Words of a binary column as rows of ``width`` letters, 0 behind the end, and their lengths."""
    offsets = np.frombuffer(column.buffers()[1], dtype=np.int32)[column.offset : column.offset + len(column) + 1].astype(np.int64)
    data = np.frombuffer(column.buffers()[2], dtype=np.uint8)
    lengths = np.diff(offsets)
    at = offsets[:-1, None] + np.arange(width)
    return np.where(np.arange(width) < lengths[:, None], data[np.minimum(at, len(data) - 1)], 0).astype(np.uint8), lengths


def _best_near(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each word of sorted groups that has near ones: how many, and the most frequent one."""
    for table, _ in groups(batches, ["length", "begin", "end", "key"]):
        bounds = np.stack([table.column(c).to_numpy() for c in Window._fields])
        firsts = np.concatenate([[0], np.flatnonzero((bounds[:, 1:] != bounds[:, :-1]).any(axis=0)) + 1, [table.num_rows]])
        for start, end in zip(firsts[:-1].tolist(), firsts[1:].tolist()):
            window = Window(*bounds[:, start].tolist())
            letters = table.column("letters").slice(start, end - start).combine_chunks()
            rows, lengths = _letter_rows(letters, window.length + 1)
            one, other = one_edit_pairs(rows, lengths, window)
            if not len(one):
                continue
            n = table.column("n").slice(start, end - start).to_numpy()
            place = np.empty(len(rows), dtype=np.int64)
            place[np.argsort(rows.view(f"S{rows.shape[1]}").ravel())] = np.arange(len(rows))
            order = np.lexsort((place[other], -n[other], one))
            one, other = one[order], other[order]
            first = np.flatnonzero(np.append(True, one[1:] != one[:-1]))
            yield pa.RecordBatch.from_arrays(
                [
                    letters.take(pa.array(one[first])), pa.array(np.diff(np.append(first, len(one)))),
                    pa.array(n[other[first]]), letters.take(pa.array(other[first])),
                ],
                ["letters", "n_near", "near_n", "near_letters"],
            )


def _roots(forms: DataFrame) -> DataFrame:
    """What the forms of words lead to: word, root. Counts grow along forms, so they never lead back."""
    roots = cut_lineage(forms.select("word", F.col("form").alias("root")))
    while True:
        # Every round doubles the steps taken.
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        joined = cut_lineage(roots.join(further, "root", "left"))
        roots = joined.select("word", F.coalesce("next", "root").alias("root"))
        if joined.where("next IS NOT NULL").isEmpty():
            return roots


def group_variants(
    words: DataFrame, min_letters: int = 7, times: int = 10, group_words: int = GROUP_WORDS
) -> DataFrame:
    """Forms and roots of a vocabulary with columns word (unique, Latin-1 letters, ``min_letters`` at least) and n.

    Returns word, form, root, n, n_near (near words) and form_n (the form's
    count). A near word is a form if it occurs ``times`` as often as the word;
    without one, form and form_n are null and the word is its own root.
    """
    vocabulary = cut_lineage(words.select("word", "n"))
    tasks = int(words.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    dealt = _in_windows(vocabulary, min_letters, group_words).select(
        "length", "begin", "end", "key", F.encode("word", "ISO-8859-1").alias("letters"), "n"
    )
    sorted_groups = dealt.repartition(tasks, "key").sortWithinPartitions("length", "begin", "end", "key")
    near = sorted_groups.mapInArrow(_best_near, "letters binary, n_near long, near_n long, near_letters binary")
    # Latin-1 bytes sort like code points. The least of these is the most frequent near word.
    best = F.min(F.struct((-F.col("near_n")).alias("less"), F.col("near_letters").alias("letters"))).alias("best")
    near = near.groupBy("letters").agg(F.sum("n_near").alias("n_near"), best)
    near = near.select(F.decode("letters", "ISO-8859-1").alias("word"), "n_near", "best")
    common = -F.col("best.less") >= times * F.col("n")
    found = cut_lineage(
        vocabulary.join(near, "word", "left").select(
            "word",
            F.when(common, F.decode("best.letters", "ISO-8859-1")).alias("form"),
            "n",
            F.coalesce("n_near", F.lit(0)).alias("n_near"),
            F.when(common, -F.col("best.less")).alias("form_n"),
        )
    )
    roots = _roots(found.where("form IS NOT NULL"))
    return found.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )


def spelling_variants(docs: DataFrame, text_column: str = "text", min_letters: int = 7, min_count: int = 2, times: int = 10) -> DataFrame:
    """Forms and roots of the words of all whole texts, as ``group_variants`` returns them."""
    return group_variants(count_words(docs, text_column, min_letters, min_count), min_letters, times)
