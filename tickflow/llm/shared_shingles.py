"""Groups of documents that share nearly all word n-grams, exact at any threshold.

A document's set holds the distinct runs of ``shingle_words`` words. Similar
sets also share elements among the smallest of each, so a first pass counts
those alone, and documents with too few of them in common with others are done. So
are those with too few among all their elements, which a second pass counts for
the rest: pages of one template that differ in their content end here.
The elements of the rest are hashed into groups. Two sets that are similar
enough differ in at most d elements, so of d + 1 groups at least one is the same
in both: documents are indexed by the content of each group, and those that
meet in one are candidates. Candidates are compared as points of group counts:
the sum of the smaller count of every coordinate bounds the overlap of two
sets, and only pairs that pass the bound are compared element by element.

Equal sets are treated as one. Candidates form clusters; a large cluster is
cut into blocks that are compared with its first member, and only documents
that did not join the cluster's main group are taken to the other blocks. So no
task holds an unbounded cluster and no list of all pairs is made.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickflow.llm.bit_maps import bit_map, is_marked
from tickflow.llm.components import connected_components
from tickflow.llm.groups_in_order import groups
from tickflow.llm.text_arrays import chunks, mix, owners, ranges, text_bytes, words
from tickflow.sources.storage import cut_lineage
from tickflow.sources.tables import read_table

#: Documents of a cluster that one task compares with each other.
BLOCK_ROWS = 1024
#: Coordinates of a count point.
COORDINATES = 32

#: From so many groups on, similar sets have a group with elements in common but for a chance under 1 in 10**10.
MANY_GROUPS = 32

#: A set's elements are kept to so many bits, next to the number of their text in a slice.
_BITS, _SLICE_ROWS = 52, 4096
_U = np.uint64


def shingle_sets(column: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct elements of every text's set, and where each set begins (with the end).

    A text of fewer words is one element, one without words has none. At most 4,096 texts.
    """
    found = words(*text_bytes(column))
    count = np.diff(found.first)
    row = owners(found.first)
    hashes = np.zeros(len(found.hashes), dtype=np.uint64)
    with np.errstate(over="ignore"):
        for step in range(size):
            following = np.zeros(len(hashes), dtype=np.uint64)
            following[: len(hashes) - step] = found.hashes[step:]
            inside = np.arange(len(hashes)) + step < found.first[1:][row]
            hashes = mix(hashes * _U(3) + np.where(inside, following, _U(step)))
    begins = np.arange(len(hashes)) - found.first[:-1][row] < np.maximum(count - size + 1, 1)[row]
    elements = np.sort((row[begins].astype(np.uint64) << _U(_BITS)) | (hashes[begins] >> _U(64 - _BITS)))
    if len(elements):
        elements = elements[np.append(True, elements[1:] != elements[:-1])]
    first = np.searchsorted(elements >> _U(_BITS), np.arange(len(count) + 1).astype(np.uint64))
    return elements & _U((1 << _BITS) - 1), first


def most_different(size: int, percent: int) -> int:
    """Most elements in which two sets of at most ``size`` elements can differ."""
    return 2 * size * (100 - percent) // (100 + percent)


def _size_class(sizes: np.ndarray, percent: int) -> np.ndarray:
    """Similar sets are in the same class of sizes or in neighbouring ones."""
    return np.floor(np.log(np.maximum(sizes, 1)) / math.log(100 / percent) + 1e-9).astype(np.int64)


def _at_least(sizes: np.ndarray, percent: int) -> np.ndarray:
    """How many elements a set has in common with any similar one."""
    return -(-percent * sizes // 100)


def smallest(elements: np.ndarray, first: np.ndarray, percent: int, more: np.ndarray | int) -> tuple[np.ndarray, np.ndarray]:
    """So many of each set's smallest elements that similar sets share ``more`` of them, and each one's set."""
    sizes = np.diff(first)
    count = np.minimum(sizes, sizes - _at_least(sizes, percent) + more)
    return elements[ranges(first[:-1], count)], np.repeat(np.arange(len(sizes)), count)


def _margin(sizes: np.ndarray) -> np.ndarray:
    return np.maximum(sizes // 10, 1)


def may_have_partners(elements: np.ndarray, first: np.ndarray, percent: int, marked: np.ndarray) -> np.ndarray:
    """Whether enough of each set's smallest elements are marked as met in other sets."""
    sizes = np.diff(first)
    values, row = smallest(elements, first, percent, _margin(sizes))
    met = np.bincount(row[is_marked(marked, values)], minlength=len(sizes))
    # A smaller partner shows fewer of its elements.
    return (sizes > 0) & (met >= _margin(_at_least(sizes, percent)))


def are_mostly_shared(elements: np.ndarray, first: np.ndarray, percent: int, shared: np.ndarray) -> np.ndarray:
    """Whether as many elements of each set are marked as in other sets as it has in common with a similar one."""
    sizes = np.diff(first)
    met = np.bincount(owners(first)[is_marked(shared, elements)], minlength=len(sizes))
    return met >= _at_least(sizes, percent)


def set_hashes(elements: np.ndarray, first: np.ndarray, salt: int) -> np.ndarray:
    """A hash of each set's elements."""
    total = np.zeros(len(elements) + 1, dtype=np.uint64)
    with np.errstate(over="ignore"):
        np.cumsum(mix(elements ^ mix(np.array([salt], dtype=np.uint64))), out=total[1:])
        return (total[first[1:]] - total[first[:-1]]).astype(np.int64)


def group_keys(elements: np.ndarray, first: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all groups of every set, for its own class of sizes and the next, and each one's set.

    Groups without elements are left out, as unrelated sets have them in common.
    Sets of few groups that have such a one give their smallest elements instead,
    of which similar sets share at least one.
    """
    sizes = np.diff(first)
    total = np.zeros(len(elements) + 1, dtype=np.uint64)
    with np.errstate(over="ignore"):
        np.cumsum(mix(elements + _U(1)), out=total[1:])
    rows = np.flatnonzero(sizes)
    place = (owners(first).astype(np.uint64) << _U(_BITS)) | elements
    keys, of = [], []
    lacking = np.zeros(len(sizes), dtype=bool)
    for level in (_size_class(sizes[rows], percent) + i for i in (0, 1)):
        largest = np.ceil(np.power(100 / percent, level + 1.0) + 1e-6).astype(np.int64)
        groups_of = most_different(largest, percent) + 1
        row = np.repeat(rows, groups_of)
        number = ranges(np.zeros(len(rows), dtype=np.int64), groups_of)
        step = np.repeat(((1 << _BITS) // groups_of + 1).astype(np.uint64), groups_of)
        base = row.astype(np.uint64) << _U(_BITS)
        begin = np.searchsorted(place, base + number.astype(np.uint64) * step)
        last = number == np.repeat(groups_of, groups_of) - 1
        end = np.where(last, first[row + 1], np.append(begin[1:], len(elements)))
        with np.errstate(over="ignore"):
            content = total[end] - total[begin]
        key = mix(content ^ mix(np.repeat(level, groups_of).astype(np.uint64) << _U(32) | number.astype(np.uint64)))
        filled = end > begin
        lacking[row[~filled & (np.repeat(groups_of, groups_of) < MANY_GROUPS)]] = True
        keys.append(key[filled])
        of.append(row[filled])
    values, row = smallest(elements, first, percent, 1)
    keys.append(mix(values[lacking[row]]))
    of.append(row[lacking[row]])
    return np.concatenate(keys), np.concatenate(of)


def _sets(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]:
    """Ids, elements and bounds of the sets of a slice of documents at a time."""
    for chunk in chunks(batches, "text"):
        for begin in range(0, chunk.num_rows, _SLICE_ROWS):
            batch = chunk.slice(begin, _SLICE_ROWS)
            yield batch.column("doc_id"), *shingle_sets(batch.column("text"), size)


def _describe(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    for ids, elements, first in _sets(batches, size):
        signs = [pa.array(set_hashes(elements, first, salt)) for salt in (1, 2)]
        yield pa.RecordBatch.from_arrays([ids, pa.array(np.diff(first).astype(np.int64)), *signs], ["doc_id", "n_shingles", "h1", "h2"])


def _smallest(batches: Iterator[pa.RecordBatch], size: int, percent: int) -> Iterator[pa.RecordBatch]:
    for _, elements, first in _sets(batches, size):
        values, _ = smallest(elements, first, percent, _margin(np.diff(first)))
        yield pa.RecordBatch.from_arrays([pa.array(values.astype(np.int64))], ["key"])


def _elements(batches: Iterator[pa.RecordBatch], size: int, percent: int, marked: np.ndarray) -> Iterator[pa.RecordBatch]:
    """All elements of the sets that may have partners, each with its set's hash."""
    for _, elements, first in _sets(batches, size):
        row = owners(first)
        stays = may_have_partners(elements, first, percent, marked)[row]
        columns = [elements[stays].astype(np.int64), set_hashes(elements, first, 1)[row[stays]]]
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["key", "of_set"])


def _keys(
    batches: Iterator[pa.RecordBatch], size: int, percent: int, marked: np.ndarray, shared: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """One row per key of each set that may have partners."""
    for ids, elements, first in _sets(batches, size):
        stays = may_have_partners(elements, first, percent, marked) & are_mostly_shared(elements, first, percent, shared)
        sizes = np.diff(first)[stays]
        elements = elements[ranges(first[:-1][stays], sizes)]
        keys, row = group_keys(elements, np.append(0, np.cumsum(sizes)), percent)
        ids = ids.take(pa.array(np.flatnonzero(stays)[row]))
        yield pa.RecordBatch.from_arrays([ids, pa.array(keys.astype(np.int64))], ["doc_id", "key"])


def local_groups(elements: np.ndarray, first: np.ndarray, percent: int) -> np.ndarray:
    """For each set, the lowest place among the sets that it reaches by links."""
    sizes = np.diff(first)
    row = owners(first)
    coordinate = (elements >> _U(_BITS - 5)).astype(np.int64)
    points = np.bincount(row * COORDINATES + coordinate, minlength=len(sizes) * COORDINATES).reshape(-1, COORDINATES)
    points = points.astype(np.int32)
    root = np.full(len(sizes), -1)

    def linked(one: int, others: np.ndarray) -> np.ndarray:
        """Which of the others' sets are similar enough to this one."""
        bound = np.minimum(points[one], points[others]).sum(axis=1)
        enough = 100 * bound >= percent * (sizes[one] + sizes[others] - bound)
        others = others[enough]
        own = elements[first[one] : first[one + 1]]
        theirs = elements[ranges(first[others], sizes[others])]
        at = np.minimum(np.searchsorted(own, theirs), len(own) - 1)
        shared = np.bincount(np.repeat(np.arange(len(others)), sizes[others]), weights=own[at] == theirs, minlength=len(others))
        return others[100 * shared >= percent * (sizes[one] + sizes[others] - shared)]

    for start in range(len(sizes)):
        if root[start] >= 0:
            continue
        root[start] = start
        members, done = [start], 0
        free = np.flatnonzero(root < 0)
        while done < len(members) and len(free):
            if len(free) < len(members) - done:
                # Fewer sets are left than members wait: ask the ones left instead.
                group = np.array(members[done:])
                joins = [x for x in free.tolist() if len(linked(x, group))]
                done = len(members)
            else:
                joins = linked(members[done], free).tolist()
                done += 1
            root[joins] = start
            members += joins
            free = free[root[free] < 0]
    return root


def _compare(batches: Iterator[pa.RecordBatch], size: int, percent: int) -> Iterator[pa.RecordBatch]:
    for table, begins in groups(batches, ["cluster", "block", "part"]):
        ids, texts = table.column("doc_id").to_numpy(), table.column("text").combine_chunks()
        root = ids.copy()
        for a, b in zip(begins[:-1], begins[1:]):
            parts = [shingle_sets(texts.slice(i, min(_SLICE_ROWS, b - i)), size) for i in range(a, b, _SLICE_ROWS)]
            elements = np.concatenate([x for x, _ in parts])
            first = np.append(0, np.cumsum(np.concatenate([np.diff(x) for _, x in parts])))
            root[a:b] = ids[a:b][local_groups(elements, first, percent)]
        yield pa.RecordBatch.from_arrays([pa.array(ids), pa.array(root)], ["doc_id", "root"])


def _links(members: DataFrame, visitors: DataFrame, texts: DataFrame, size: int, percent: int) -> DataFrame:
    """Compare clusters block by block, every block together with each part of the cluster's visitors."""
    blocks = members.groupBy("cluster").agg(F.ceil(F.count("*") / BLOCK_ROWS).alias("blocks"))
    parts = visitors.groupBy("cluster").agg(F.ceil(F.count("*") / BLOCK_ROWS).alias("parts"))
    both = blocks.join(parts, "cluster")
    spread = lambda n: F.pmod(F.xxhash64("doc_id"), F.col(n))
    every = lambda n: F.explode(F.sequence(F.lit(0).cast("long"), F.col(n) - 1))
    home = members.join(both, "cluster").select("cluster", "doc_id", spread("blocks").alias("block"), every("parts").alias("part"))
    guests = visitors.join(both, "cluster").select("cluster", "doc_id", every("blocks").alias("block"), spread("parts").alias("part"))
    return (
        home.union(guests)
        .distinct()
        .join(texts, "doc_id")
        .repartition("cluster", "block", "part")
        .sortWithinPartitions("cluster", "block", "part", "doc_id")
        .mapInArrow(lambda batches: _compare(batches, size, percent), "doc_id long, root long")
        .where("doc_id <> root")
    )


def similar_documents(
    docs: DataFrame, percent: int = 80, shingle_words: int = 5, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Link documents whose sets' overlap is at least ``percent`` of their union.

    Returns one row per document: doc_id, n_shingles (size of its set) and
    component_id (the smallest id that it reaches by links, itself included).
    A null text or one without words has an empty set and links with nothing; a
    text with fewer words than a shingle is one element. Ids are unique
    integers. Equal texts link; other columns are left out of the result.
    """
    rows = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text"))
    sets = cut_lineage(
        rows.mapInArrow(lambda batches: _describe(batches, shingle_words), "doc_id long, n_shingles long, h1 long, h2 long")
    )
    distinct = sets.where("n_shingles > 0").groupBy("n_shingles", "h1", "h2").agg(F.min("doc_id").alias("class_id"))
    shown = rows.mapInArrow(lambda batches: _smallest(batches, shingle_words, percent), "key long")
    marked = docs.sparkSession.sparkContext.broadcast(bit_map(shown.groupBy("key").count().where("count > 1").select("key")))
    elements = rows.mapInArrow(lambda batches: _elements(batches, shingle_words, percent, marked.value), "key long, of_set long")
    # Copies of one text do not make its elements shared.
    sides = elements.groupBy("key").agg(F.min("of_set").alias("low"), F.max("of_set").alias("high"))
    shared = docs.sparkSession.sparkContext.broadcast(bit_map(sides.where("low < high").select("key")))
    keys = rows.mapInArrow(
        lambda batches: _keys(batches, shingle_words, percent, marked.value, shared.value), "doc_id long, key long"
    )
    # Of equal sets only the first goes on.
    keys = cut_lineage(keys.join(distinct.select(F.col("class_id").alias("doc_id")), "doc_id", "left_semi"))
    met = keys.groupBy("key").agg(F.min("doc_id").alias("first"))
    candidates = keys.join(met, "key").where("doc_id > first").select("doc_id", "first").distinct()
    clusters = cut_lineage(connected_components(candidates).select("id", F.col("component").alias("cluster")))

    members = clusters.select("cluster", F.col("id").alias("doc_id"))
    large = members.groupBy("cluster").count().where(F.col("count") > BLOCK_ROWS).select("cluster")
    # A cluster of several blocks is tied together by its first member.
    pivots = members.groupBy("cluster").agg(F.min("doc_id").alias("doc_id"))
    links = cut_lineage(_links(members, pivots, rows, shingle_words, percent))
    component = cut_lineage(connected_components(links))
    large = cut_lineage(members.join(large, "cluster"))
    if not large.isEmpty():
        settled = large.join(component, large["doc_id"] == component["id"], "left").select(
            "cluster", "doc_id", F.coalesce("component", "doc_id").alias("component")
        )
        main = settled.groupBy("cluster", "component").count().groupBy("cluster").agg(F.max_by("component", "count").alias("main"))
        others = settled.join(main, "cluster").where("component <> main").select("cluster", "doc_id")
        links = links.union(_links(large, cut_lineage(others), rows, shingle_words, percent))
        component = connected_components(links)

    classes = distinct.join(component, distinct["class_id"] == component["id"], "left").select(
        "n_shingles", "h1", "h2", F.coalesce("component", "class_id").alias("component_id")
    )
    found = sets.select("doc_id", "n_shingles", "h1", "h2").join(classes, ["n_shingles", "h1", "h2"], "left")
    return found.select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def near_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share nine tenths of their three-word shingles."""
    return similar_documents(read_table(spark, tables_dir, "documents"), percent=90, shingle_words=3)
