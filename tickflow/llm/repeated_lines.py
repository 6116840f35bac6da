"""Remove lines that repeat an earlier line of the corpus, exactly or within one word edit.

A line's deletion neighbourhood is the set of its variants with one word left
out. Two lines are one substitution apart when they have as many words and
agree after the word at the same place is left out of both; they are one
insertion apart when one of them equals a variant of the other. So variants are
hashed together with what makes the distance certain (the place and the number
of words), and equal keys are joined. A line goes if an earlier line that stays
is that near, so what goes always has a near copy left.

Only lines that can have a partner send out variants: of two lines one edit
apart, either the first or the second half of their words is the same. The
first places of lines that share a half with a different line are marked in a
bit map of fixed size, which every task gets; a bit set by chance costs time
but changes no result.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickflow.llm.bit_maps import bit_map, is_marked
from tickflow.llm.text_arrays import chunks, mix, owners, power, ranges, span_hashes, span_sums, text_bytes, words
from tickflow.sources.storage import cut_lineage
from tickflow.sources.tables import read_table

#: Shorter lines are removed only when they repeat exactly: one word is more than a fifth of them.
MIN_WORDS = 5

_U = np.uint64


class Lines(NamedTuple):
    """Lines with words: their text's row, number in the text, and span of words."""

    row: np.ndarray
    number: np.ndarray
    first: np.ndarray
    last: np.ndarray
    words: np.ndarray


def _lines(column: pa.Array) -> Lines:
    data, offsets = text_bytes(column)
    found = words(data, offsets)
    breaks = np.flatnonzero(data == 10)
    line = np.searchsorted(breaks, found.starts) + owners(found.first)
    begins = np.flatnonzero(np.append(True, line[1:] != line[:-1])) if len(line) else np.zeros(0, dtype=np.int64)
    row = owners(found.first)[begins]
    number = line[begins] - row - np.searchsorted(breaks, offsets[:-1])[row]
    return Lines(row, number, begins, np.append(begins[1:], len(line)), found.hashes)


def _halves(lines: Lines) -> np.ndarray:
    """Four keys per line: both halves, as of a longest partner with as many words and with one more."""
    count = lines.last - lines.first
    keys = []
    for more in (0, 1):
        longest = count + more
        front = longest // 2
        back = longest - 1 - front
        for side, start, end in ((1, lines.first, lines.first + front), (2, lines.last - back, lines.last)):
            start, end = np.clip(start, lines.first, lines.last), np.clip(end, lines.first, lines.last)
            keys.append(mix(span_hashes(lines.words, start, end) ^ (longest * 4 + side).astype(np.uint64)))
    return np.array(keys)


def _spots(doc_ids: np.ndarray, lines: np.ndarray) -> np.ndarray:
    """The number that stands for a line's place in the corpus."""
    return mix(mix(doc_ids.astype(np.uint64)) + lines.astype(np.uint64)).astype(np.int64)


def _signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in chunks(batches, "text"):
        lines = _lines(batch.column("text"))
        doc_ids = batch.column("doc_id").to_numpy()[lines.row]
        columns = {
            "doc_id": doc_ids,
            "line": lines.number,
            "spot": _spots(doc_ids, lines.number),
            "h1": span_hashes(lines.words, lines.first, lines.last),
            "h2": span_hashes(mix(lines.words), lines.first, lines.last),
        }
        short = lines.last - lines.first < MIN_WORDS
        halves = [pa.array(k.astype(np.int64), mask=short) for k in _halves(lines)]
        arrays = [pa.array(x.astype(np.int64)) for x in columns.values()]
        yield pa.RecordBatch.from_arrays(arrays + halves, [*columns, "k1", "k2", "k3", "k4"])


def _variants(batches: Iterator[pa.RecordBatch], marked: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Marked lines with each word left out once, as substitutions and as deletions, and as they are."""
    for batch in chunks(batches, "text"):
        lines = _lines(batch.column("text"))
        doc_ids = batch.column("doc_id").to_numpy()[lines.row]
        keep = is_marked(marked, _spots(doc_ids, lines.number))
        keep &= lines.last - lines.first >= MIN_WORDS
        first, last, doc_ids, number = lines.first[keep], lines.last[keep], doc_ids[keep], lines.number[keep]
        count = last - first
        line = np.repeat(np.arange(len(count)), count)
        out = ranges(first, count)
        place = out - first[line]
        with np.errstate(over="ignore"):
            left = span_sums(lines.words, first[line], out)
            left += power(place) * span_sums(lines.words, out + 1, last[line])
        whole = span_sums(lines.words, first, last)
        fewer = mix(count.astype(np.uint64) - _U(1))[line]
        keys = [mix(left ^ mix(fewer + place.astype(np.uint64) + _U(1))), mix(left ^ fewer), mix(whole ^ mix(count.astype(np.uint64)))]
        of = np.concatenate([line, line, np.arange(len(count))])
        yield pa.RecordBatch.from_arrays(
            [
                pa.array(np.concatenate(keys).astype(np.int64)),
                pa.array(np.repeat(np.arange(3), [len(k) for k in keys]).astype(np.int32)),
                pa.array(doc_ids[of]),
                pa.array(number[of].astype(np.int64)),
            ],
            ["key", "kind", "doc_id", "line"],
        )


def _flags(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Line numbers of each text as an array of booleans."""
    for batch in batches:
        numbers = batch.column("lines").to_pylist()
        flags = []
        for kept in numbers:
            row = np.zeros(max(kept) + 1, dtype=bool)
            row[kept] = True
            flags.append(row)
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(flags, pa.list_(pa.bool_()))], ["doc_id", "kept"])


def _meetings(rows: DataFrame, distinct: DataFrame) -> DataFrame:
    """Variants that meet those of other lines: key, kind and place of the line."""
    halves = distinct.select("first", "h1", F.explode(F.array("k1", "k2", "k3", "k4")).alias("key")).where("key IS NOT NULL")
    shared = halves.groupBy("key").agg(F.min("h1").alias("low"), F.max("h1").alias("high")).where("low < high")
    spots = halves.join(shared.select("key"), "key", "left_semi").select("first.spot")
    marked = rows.sparkSession.sparkContext.broadcast(bit_map(spots))

    variants = rows.mapInArrow(lambda b: _variants(b, marked.value), "key long, kind int, doc_id long, line long")
    # Dealt by key once, for the groups and for their members.
    variants = variants.select("key", "kind", F.struct("doc_id", "line").alias("place")).repartition("key")
    last = lambda kind: F.max(F.when(F.col("kind") == kind, F.col("place")))
    first = F.min(F.when(F.col("kind") == 0, F.col("place")))
    groups = variants.groupBy("key").agg(first.alias("first"), *[last(k).alias(f"last_{k}") for k in range(3)])
    groups = groups.where("first < last_0 OR (last_1 IS NOT NULL AND last_2 IS NOT NULL)").select("key")
    meetings = cut_lineage(variants.join(groups, "key", "left_semi"))
    marked.destroy()
    return meetings


def _near_a_kept_line(meetings: DataFrame) -> DataFrame:
    """Places of lines that have an earlier line within one word edit which itself stays.

    A line stays once none of the lines before it that it meets is left, and goes
    once one of them stays. Every round decides all lines that can be told so
    far; in a group of lines that all meet, that is the whole group in two rounds.
    """
    rows, gone = meetings.withColumn("stays", F.lit(False)), []
    while True:
        # A longer line's variant (1) meets whole lines (2); lines with a word replaced (0) meet each other.
        least = lambda kind, which: F.min(F.when((F.col("kind") == kind) & which, F.col("place")))
        met = rows.groupBy("key").agg(
            *[least(k, F.lit(True)).alias(f"any_{k}") for k in range(3)], *[least(k, F.col("stays")).alias(f"kept_{k}") for k in range(3)]
        )

        def before(name: str) -> Column:
            other = F.when(F.col("kind") == 0, F.col(f"{name}_0")).when(F.col("kind") == 1, F.col(f"{name}_2")).otherwise(F.col(f"{name}_1"))
            return F.max(F.coalesce(other < F.col("place"), F.lit(False)))

        told = cut_lineage(
            rows.join(met, "key").groupBy("place").agg(before("any").alias("waits"), before("kept").alias("goes"), F.max("stays").alias("stayed"))
        )
        gone.append(told.where("goes").select("place.*"))
        if told.where("waits AND NOT goes AND NOT stayed").isEmpty() and told.where("NOT waits AND NOT stayed").isEmpty():
            return reduce(DataFrame.union, gone)
        left = told.where("NOT goes").select("place", (~F.col("waits")).alias("stays"))
        rows = cut_lineage(rows.drop("stays").join(left, "place"))


def drop_repeated_lines(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", removed_column: str | None = None
) -> DataFrame:
    """Remove every line that repeats an earlier one that stays, exactly or (from five words on) within one word edit.

    Earlier is by document id, then by place in the text; upper and lower case
    and the amount of white space between words make no difference. The result
    has the rows and columns of ``docs`` with the text rewritten; the other
    columns stay, whatever their names. Lines without words stay where they
    are, null stays null, and a text whose lines all went is left with what
    held no words. ``removed_column`` adds how many lines were removed. Ids are
    unique integers.
    """
    rows = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text"))
    signatures = rows.mapInArrow(
        _signatures, "doc_id long, line long, spot long, h1 long, h2 long, k1 long, k2 long, k3 long, k4 long"
    )
    distinct = cut_lineage(
        signatures.groupBy("h1", "h2").agg(
            F.min(F.struct("doc_id", "line", "spot")).alias("first"), *[F.min(k).alias(k) for k in ("k1", "k2", "k3", "k4")]
        )
    )
    later = _near_a_kept_line(_meetings(rows, distinct))
    kept = (
        distinct.select("first.doc_id", "first.line")
        .join(later, ["doc_id", "line"], "left_anti")
        .groupBy("doc_id")
        .agg(F.collect_list("line").alias("lines"))
        .mapInArrow(_flags, "doc_id long, kept array<boolean>")
    )
    joined = docs.select(F.struct("*").alias("row"), F.col(id_column).cast("long").alias("doc_id")).join(kept, "doc_id", "left")
    text = F.col("row").getField(text_column)
    lines = F.split(text, "\n")
    stays = lambda line, number: F.coalesce(F.get("kept", number), F.lit(False)) | ~line.rlike(r"[^\x09-\x0D\x20]")
    left = F.filter(lines, stays)
    removed = F.coalesce(F.size(lines) - F.size(left), F.lit(0)).cast("long")
    # The columns of docs come out of their struct last, so that no name can stand for another column.
    rewritten = joined.select("row", F.array_join(left, "\n").alias("left_text"), removed.alias("left_out"))
    columns = [F.col("left_text") if name == text_column else F.col("row").getField(name) for name in docs.columns]
    names = list(docs.columns)
    if removed_column:
        columns.append(F.col("left_out"))
        names.append(removed_column)
    return rewritten.select(*columns).toDF(*names)


def documents_without_repeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with what is left of its text, and how many lines were removed."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return drop_repeated_lines(docs, removed_column="removed_lines")
