"""Near-duplicate embeddings by p-stable hashing and exact cosine checks.

Unit vectors are projected on random normal directions; each projection is
cut into cells of fixed width, and several cells together name a bucket. Near
vectors share a bucket in at least one of several tables with a probability
that the number of tables is chosen for. Inside buckets every pair's cosine is
computed in double precision. A pair counts in the first table where it meets,
so no list of pairs is made or shuffled.

Equal vectors are treated as one with a weight. A bucket of many vectors is
cut into blocks, and pairs of blocks are dealt to tasks.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickflow.llm.components import connected_components
from tickflow.llm.groups_in_order import groups
from tickflow.llm.text_arrays import mix
from tickflow.sources.storage import cut_lineage
from tickflow.sources.tables import read_table

#: Width of a cell, for unit vectors.
WIDTH = 2.5
#: Unrelated vectors that may meet in a bucket on average.
STRANGERS = 32
#: Vectors of a bucket that one task compares with as many others.
BLOCK_ROWS = 2048


def _same_cell(distance: float) -> float:
    """Probability that one projection puts two points at ``distance`` into the same cell."""
    t = WIDTH / distance
    return math.erf(t / math.sqrt(2)) - 2 / (math.sqrt(2 * math.pi) * t) * (1 - math.exp(-t * t / 2))


def table_sizes(vectors: int, threshold: float, recall: float) -> tuple[int, int]:
    """Projections per table and number of tables for so many vectors per label."""
    near, far = _same_cell(math.sqrt(2 - 2 * threshold)), _same_cell(math.sqrt(2))
    projections = max(1, math.ceil(math.log(max(1.0, vectors / STRANGERS)) / -math.log(far)))
    return projections, max(1, math.ceil(math.log(1 - recall) / math.log(1 - near**projections)))


def unit_rows(column: pa.Array) -> np.ndarray:
    """Equally long vectors as unit rows in double precision."""
    values = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)
    values = values / np.abs(values).max(axis=1, keepdims=True)
    return values / np.sqrt((values * values).sum(axis=1, keepdims=True))


def _bucket_keys(batches: Iterator[pa.RecordBatch], projections: int, tables: int) -> Iterator[pa.RecordBatch]:
    """One hash per table for every vector; label and length are part of it."""
    for batch in batches:
        sizes = batch.column("size").to_numpy()
        for size in np.unique(sizes):
            rows = batch.filter(pa.array(sizes == size))
            random = np.random.default_rng(int(size))
            directions = random.normal(size=(int(size), projections * tables))
            shift = random.uniform(0, WIDTH, projections * tables)
            cells = np.floor((unit_rows(rows.column("vector")) @ directions + shift) / WIDTH).astype(np.int64)
            cells = cells.astype(np.uint64).reshape(rows.num_rows, tables, projections)
            keys = mix(rows.column("label").to_numpy().astype(np.uint64) * np.uint64(1 << 20) + np.uint64(size))[:, None]
            keys = mix(keys ^ np.arange(1, tables + 1, dtype=np.uint64))
            for i in range(projections):
                keys = mix(keys ^ cells[:, :, i])
            flat = pa.array(keys.astype(np.int64).ravel())
            offsets = pa.array(np.arange(rows.num_rows + 1, dtype=np.int32) * tables)
            yield pa.RecordBatch.from_arrays(
                [rows.column("vec_id"), rows.column("copies"), rows.column("vector"), pa.ListArray.from_arrays(offsets, flat)],
                ["vec_id", "copies", "vector", "keys"],
            )


def _compare(batches: Iterator[pa.RecordBatch], threshold: float) -> Iterator[pa.RecordBatch]:
    """Links of each vector inside its bucket (counted by copies), and the smallest id it reaches there."""
    for table, first in groups(batches, ["key", "low", "high"]):
        ids, copies = table.column("vec_id").to_numpy(), table.column("copies").to_numpy()
        block, number = table.column("block").to_numpy(), table.column("table").to_numpy()
        keys = table.column("keys").combine_chunks().flatten().to_numpy().reshape(table.num_rows, -1)
        low, high = table.column("low").to_numpy(), table.column("high").to_numpy()
        vectors = table.column("vector").combine_chunks()
        links, root = np.zeros(len(ids), dtype=np.int64), ids.copy()
        for a, b in zip(first[:-1], first[1:]):
            if b - a < 2:
                continue
            unit = unit_rows(vectors.slice(a, b - a))
            near = unit @ unit.T >= threshold
            np.fill_diagonal(near, False)
            if low[a] != high[a]:  # two blocks: only pairs across them
                near &= block[a:b][:, None] != block[a:b][None, :]
            if not near.any():
                continue
            reach = ids[a:b].copy()
            while True:
                lower = np.minimum(reach, np.where(near, reach[None, :], np.iinfo(np.int64).max).min(axis=1))
                if (lower == reach).all():
                    break
                reach = lower
            root[a:b] = reach
            for earlier in range(number[a]):
                near &= keys[a:b, earlier][:, None] != keys[a:b, earlier][None, :]
            links[a:b] = near @ copies[a:b]
        found = root != ids
        found |= links > 0
        yield pa.RecordBatch.from_arrays(
            [pa.array(ids[found]), pa.array(links[found]), pa.array(root[found])], ["vec_id", "links", "root"]
        )


def near_vectors(
    vectors: DataFrame,
    threshold: float = 0.93,
    recall: float = 0.99,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    label_column: str = "label",
) -> DataFrame:
    """Link vectors of equal label whose cosine is at least ``threshold``.

    ``recall`` is the probability of finding a pair just at the threshold;
    nearer pairs are found more surely. Returns one row per row of ``vectors``:
    vec_id, n_links (other rows linked to it directly), component_id (the
    smallest id it reaches) and kept (whether that is itself). A row without a
    label, or whose vector is null, empty, zero or holds null or non-finite
    numbers, links with nothing; so do vectors of different lengths. Labels are
    integers; ids are unique. Other columns are left out of the result.
    """
    rows = vectors.select(
        F.col(id_column).alias("vec_id"), F.col(vector_column).alias("vector"), F.col(label_column).cast("long").alias("label")
    )
    bad = F.exists("vector", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    fit = F.coalesce(F.col("label").isNotNull() & ~bad & F.exists("vector", lambda x: x != 0), F.lit(False))
    # Equal vectors have equal hashes; two hashes keep different ones apart.
    rows = rows.select(
        "vec_id", "label", "vector", fit.alias("fit"), F.xxhash64("vector").alias("h1"), F.xxhash64(F.lit(1), "vector").alias("h2")
    )
    distinct = rows.where("fit").groupBy("label", "h1", "h2").agg(F.min("vec_id").alias("class_id"), F.count("*").alias("copies"))
    distinct = cut_lineage(distinct)
    most = distinct.groupBy("label").count().agg(F.max("count")).first()[0] or 0
    projections, tables = table_sizes(most, threshold, recall)

    signed = (
        rows.select("vec_id", "label", "vector", F.size("vector").cast("long").alias("size"))
        .join(distinct.select(F.col("class_id").alias("vec_id"), "copies"), "vec_id")
        .mapInArrow(
            lambda batches: _bucket_keys(batches, projections, tables),
            f"vec_id long, copies long, vector {rows.schema['vector'].dataType.simpleString()}, keys array<long>",
        )
    )
    signed = cut_lineage(signed)
    keys = signed.select("vec_id", F.posexplode("keys").alias("table", "key"))
    blocks = keys.groupBy("key").agg(F.ceil(F.count("*") / BLOCK_ROWS).alias("blocks"), F.count("*").alias("n")).where("n > 1")
    block = F.pmod(F.xxhash64("vec_id"), F.col("blocks"))
    placed = (
        keys.join(blocks, "key")
        .select("vec_id", "table", "key", block.alias("block"), F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)).alias("other"))
        .select("vec_id", "table", "key", "block", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"))
    )
    compared = (
        placed.join(signed, "vec_id")
        .repartition("key", "low", "high")
        .sortWithinPartitions("key", "low", "high")
        .mapInArrow(lambda batches: _compare(batches, threshold), "vec_id long, links long, root long")
    )
    compared = cut_lineage(compared.groupBy("vec_id", "root").agg(F.sum("links").alias("links")))
    component = connected_components(compared.select("vec_id", "root"))
    links = compared.groupBy("vec_id").agg(F.sum("links").alias("links"))
    classes = (
        distinct.join(links, distinct["class_id"] == links["vec_id"], "left")
        .join(component, distinct["class_id"] == component["id"], "left")
        .select(
            "label", "h1", "h2",
            (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
            F.coalesce("component", "class_id").alias("component_id"),
        )
    )
    found = rows.where("fit").select("vec_id", "label", "h1", "h2").join(classes, ["label", "h1", "h2"])
    alone = rows.where("NOT fit").select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    return found.select("vec_id", "n_links", "component_id").union(alone).withColumn(
        "kept", F.col("vec_id") == F.col("component_id")
    )


def near_duplicate_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate groups of all stored embeddings; dropping rows that are not kept leaves one per group."""
    return near_vectors(read_table(spark, tables_dir, "embeddings"))
