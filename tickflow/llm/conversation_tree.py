"""A tree of what conversations have in common from their first turn on.

A node stands for a sequence of first turns (role and text); its members are
the conversations that begin so. The root, at depth 0, has no turns and all
conversations. A training job can process the turns of a node once for all
members; ``saved_tokens`` says how much that saves below each node.

Conversations are never put together in one place. Every turn gets a digest of
the conversation up to there. Two counters per digest, shared with others that
fall on the same spots, form a count-min sketch that tells "once" from "more":
where it says once, no other conversation begins so, and the rest of the
conversation is reported where it lies. Only digests that may be shared are
grouped, exactly. Sums over a node's subtree need no walk down the tree: the
smallest member of a node stands for it, and every other member saves the
turns for which another one stands.

Turns follow each other by turn (null first), role, the text's first letters
and a hash of the text, so the order of equal turn numbers is the same in every run.
Null roles and texts count as empty, repeated rows are turns of their own, a
conversation may be of any length, and no conversations give no nodes. Other
columns are left out, whatever their names.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickflow.llm.bit_maps import MAP_BITS, bit_map, is_marked
from tickflow.llm.heavy_keys import join_counted
from tickflow.llm.text_arrays import power_of, span_sums
from tickflow.sources.storage import cut_lineage

#: Rows of one key from which on a join sends the key's partner to all tasks.
HEAVY_ROWS = 100_000

_DIGEST = ["a", "b"]
_PARENT = {"a": "parent_a", "b": "parent_b"}
_PREFIXES = (
    "conv_id long, depth long, a long, b long, parent_a long, parent_b long, words_before long, words long, ends boolean"
)


def _turns_in_order(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """One row for the beginning of every conversation and one per turn, sorted in tasks that follow each other.

    Rows are dealt by ranges of the whole order, so a long conversation is split.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    rows = turns.select(
        "conv_id", F.lit(True).alias("said"), "turn", role.alias("role"), F.left(text, F.lit(32)).alias("head"),
        F.xxhash64(role, text).alias("a"), F.xxhash64(text, F.lit(1), role).alias("b"),
        F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")).cast("long").alias("words"),
    )
    start = conversations.select("conv_id").distinct().select(
        "conv_id", F.lit(False).alias("said"), F.lit(0).cast("long").alias("a"), F.lit(0).cast("long").alias("b"),
        F.lit(0).cast("long").alias("words"),
    )
    order = ["conv_id", "said", "turn", "role", "head", "a", "b"]
    spread = rows.unionByName(start, allowMissingColumns=True).repartitionByRange(*order).sortWithinPartitions(*order)
    return cut_lineage(spread.select(F.spark_partition_id().alias("part"), "conv_id", "a", "b", "words"))


class _Running:
    """Depth, digests and words of the conversation that a task is reading; goes on where another task stopped."""

    def __init__(self, conv_id: int | None = None, rows: int = 0, a: int = 0, b: int = 0, words: int = 0) -> None:
        self.conv_id, self.rows, self.a, self.b, self.words = conv_id, rows, a, b, words

    def add(self, batch: pa.RecordBatch) -> dict[str, np.ndarray]:
        """Prefixes of a batch of rows in order; the last conversation stays open."""
        conv, words = batch.column("conv_id").to_numpy(), batch.column("words").to_numpy()
        new = np.append(True, conv[1:] != conv[:-1])
        heads = np.flatnonzero(new)
        start = heads[np.cumsum(new) - 1]
        ends = np.arange(1, len(conv) + 1)
        total = np.cumsum(words)
        found = {"conv_id": conv, "depth": ends - 1 - start, "words_before": total - words - (total - words)[start], "words": words}
        goes_on = slice(0, heads[1] if len(heads) > 1 else len(conv)) if conv[0] == self.conv_id else slice(0, 0)
        for name, earlier in (("a", self.a), ("b", self.b)):
            with np.errstate(over="ignore"):
                digest = span_sums(batch.column(name).to_numpy().view(np.uint64), start, ends)
                digest[goes_on] = np.uint64(earlier) + power_of(self.rows) * digest[goes_on]
            found[name] = digest
            found[f"parent_{name}"] = np.append(np.uint64(earlier), digest[:-1])
        found["depth"][goes_on] += self.rows
        found["words_before"][goes_on] += self.words
        self.conv_id, self.rows = int(conv[-1]), int(found["depth"][-1]) + 1
        self.a, self.b = int(found["a"][-1]), int(found["b"][-1])
        self.words = int(found["words_before"][-1] + words[-1])
        return found


def _prefixes(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """Every beginning of every conversation: its depth, digests (also without its last turn) and words."""
    ordered = _turns_in_order(turns, conversations)

    def read_to_end(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        state, first, part = _Running(), None, None
        for batch in batches:
            if batch.num_rows:
                first = batch.column("conv_id")[0].as_py() if first is None else first
                part = batch.column("part")[0].as_py()
                state.add(batch)
        if part is not None:
            digests = np.array([state.a, state.b], dtype=np.uint64).view(np.int64)
            row = [part, first, state.conv_id, state.rows, *digests.tolist(), state.words]
            yield pa.RecordBatch.from_arrays([pa.array([v], pa.int64()) for v in row], names)

    names = ["part", "first", "conv_id", "rows", "a", "b", "words"]
    # One row per task: what its last conversation came to.
    tasks = ordered.mapInArrow(read_to_end, ", ".join(f"{n} long" for n in names)).orderBy("part").collect()
    begins, following, state = {}, {}, _Running()
    for task, after in zip(tasks, [*tasks[1:], None]):
        begins[task.part] = state
        following[task.part] = after and after.first
        a, b = (int(np.int64(v).view(np.uint64)) for v in (task.a, task.b))
        if task.first == task.conv_id == state.conv_id:
            factor = int(power_of(state.rows))
            a, b = (state.a + factor * a) % 2**64, (state.b + factor * b) % 2**64
            state = _Running(task.conv_id, state.rows + task.rows, a, b, state.words + task.words)
        else:
            state = _Running(task.conv_id, task.rows, a, b, task.words)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        state, held = None, None
        columns = [c.split()[0] for c in _PREFIXES.split(", ")]

        def closed(rows: dict[str, np.ndarray], next_conv: int | None) -> pa.RecordBatch:
            rows["ends"] = np.append(rows["conv_id"][1:] != rows["conv_id"][:-1], rows["conv_id"][-1] != next_conv)
            return pa.RecordBatch.from_arrays(
                [pa.array(rows[c].view(np.int64) if rows[c].dtype == np.uint64 else rows[c]) for c in columns], columns
            )

        for batch in batches:
            if not batch.num_rows:
                continue
            part = batch.column("part")[0].as_py()
            if state is None:
                begin = begins[part]
                state = _Running(begin.conv_id, begin.rows, begin.a, begin.b, begin.words)
            if held is not None:
                yield closed(held, batch.column("conv_id")[0].as_py())
            held = state.add(batch)
        if held is not None:
            yield closed(held, following[part])

    return cut_lineage(ordered.mapInArrow(read, _PREFIXES))


def _screened(prefixes: DataFrame) -> DataFrame:
    """Add whether other conversations may begin like this one, with its last turn (shared) and without (parent_shared)."""
    context = prefixes.sparkSession.sparkContext
    maps = []
    for name in _DIGEST:
        spots = prefixes.groupBy(F.col(name).bitwiseAND((1 << MAP_BITS) - 1).alias("spot")).count()
        maps.append(context.broadcast(bit_map(spots.where("count > 1").select("spot"))))

    def screen(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for prefix, name in (("", "shared"), ("parent_", "parent_shared")):
                marked = [is_marked(m.value, batch.column(prefix + d).to_numpy().view(np.uint64)) for m, d in zip(maps, _DIGEST)]
                batch = batch.append_column(name, pa.array(marked[0] & marked[1]))
            yield batch

    return prefixes.mapInArrow(screen, f"{_PREFIXES}, shared boolean, parent_shared boolean")


def _members_digests(ends: DataFrame) -> DataFrame:
    """SHA-256 of the comma-joined ids of conversations that end at each node.

    Ids are sorted and joined piece by piece in many tasks; only the pieces of
    a node meet, and are digested one after another.
    """

    def runs(batch: pa.RecordBatch) -> Iterator[tuple[tuple[int, int], int, int]]:
        a, b = (batch.column(d).to_numpy() for d in _DIGEST)
        bounds = np.flatnonzero(np.concatenate([[True], (a[1:] != a[:-1]) | (b[1:] != b[:-1]), [True]]))
        for start, end in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
            yield (int(a[start]), int(b[start])), start, end

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                ids = batch.column("conv_id").to_pylist()
                rows = [(*node, ids[start], ",".join(map(str, ids[start:end]))) for node, start, end in runs(batch)]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)], ["a", "b", "conv_id", "ids"])

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        open_node, state = None, hashlib.sha256()
        for batch in batches:
            done = []
            texts = batch.column("ids")
            for node, start, end in runs(batch) if batch.num_rows else ():
                if node != open_node:
                    if open_node is not None:
                        done.append((*open_node, state.hexdigest()))
                    open_node, state = node, hashlib.sha256()
                else:
                    state.update(b",")
                for row in range(start, end):
                    state.update((b"," if row > start else b"") + texts[row].as_py().encode())
            if done:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*done)], ["a", "b", "ends_sha256"])
        if open_node is not None:
            yield pa.RecordBatch.from_arrays(
                [pa.array([v]) for v in (*open_node, state.hexdigest())], ["a", "b", "ends_sha256"]
            )

    pieces = ends.repartitionByRange("a", "b", "conv_id").sortWithinPartitions("a", "b", "conv_id")
    pieces = pieces.mapInArrow(join, "a long, b long, conv_id long, ids string")
    together = pieces.repartition("a", "b").sortWithinPartitions("a", "b", "conv_id")
    return together.mapInArrow(digest, "a long, b long, ends_sha256 string")


def conversation_tree(
    turns: DataFrame, conversations: DataFrame | None = None, heavy_rows: int = HEAVY_ROWS
) -> DataFrame:
    """The nodes of all beginnings of conversations.

    ``turns`` has conv_id (long, not null), turn (any type that sorts), role and
    text; ``conversations`` lists conv_id of all conversations where some have
    no turns. Returns per node conv_id (the smallest member, which with the
    depth names the node), depth, parent_conv_id (null for the root), n_convs
    (members), n_children, n_leaves (nodes without children in the subtree, the
    node itself included), saved_tokens (over the subtree, the words of each
    node's last text times its members but one) and ends_sha256 (of the
    comma-joined ids, in ascending order, of members with no further turn).
    """
    screened = _screened(_prefixes(turns, conversations or turns))
    no_members = F.sha2(F.lit("").cast("binary"), 256)
    own_digest = F.when(F.col("ends"), F.sha2(F.col("conv_id").cast("string").cast("binary"), 256)).otherwise(no_members)
    alone = [
        F.lit(1).cast("long").alias("n_convs"), F.when(F.col("ends"), 0).otherwise(1).cast("long").alias("n_children"),
        F.lit(1).cast("long").alias("n_leaves"), F.lit(0).cast("long").alias("saved_tokens"), own_digest.alias("ends_sha256"),
    ]
    above = F.when(F.col("depth") > 0, F.col("conv_id")).alias("parent_conv_id")
    tails = screened.where("NOT shared AND (depth = 0 OR NOT parent_shared)").select("conv_id", "depth", above, *alone)

    close = cut_lineage(screened.where("shared OR (depth > 0 AND parent_shared)"))
    members, tops = close.where("shared"), close.where("NOT shared")
    nodes = cut_lineage(
        members.groupBy(*_DIGEST).agg(
            F.min("conv_id").alias("first_conv"), F.min("depth").alias("depth"), F.count("*").alias("n_convs"),
            F.count_if("ends").alias("n_ends"), *[F.min(p).alias(p) for p in _PARENT.values()],
        )
    )
    # Up to ``own_from`` words, others stand for the turns of a conversation. A conversation
    # has at most one leaf that it stands for.
    placed = join_counted(members, nodes.select(*_DIGEST, "first_conv", "n_convs", "n_ends"), _DIGEST, "n_convs", heavy_rows)
    stands = F.col("conv_id") == F.col("first_conv")
    shares = placed.select(
        "conv_id", F.lit(1).alias("row"), (stands & F.col("ends") & (F.col("n_ends") == F.col("n_convs"))).alias("leaf"),
        F.when(stands, F.col("words_before")).when(F.col("ends"), F.col("words_before") + F.col("words")).alias("own_from"),
    ).unionByName(tops.select("conv_id", F.lit(0).alias("row"), F.lit(True).alias("leaf"), F.col("words_before").alias("own_from")))
    shares = cut_lineage(
        shares.groupBy("conv_id").agg(
            F.sum("row").alias("n_rows"), F.max(F.col("leaf").cast("long")).alias("leaf"), F.min("own_from").alias("own_from")
        )
    )
    saved = F.greatest(F.col("own_from") - F.col("words_before"), F.lit(0))
    sums = join_counted(members, shares, ["conv_id"], "n_rows", heavy_rows).groupBy(*_DIGEST).agg(
        F.sum("leaf").alias("n_leaves"), F.sum(saved).alias("saved_tokens")
    )
    parents = [F.col(p).alias(d) for d, p in _PARENT.items()]
    children = nodes.where("depth > 0").select(*parents).unionByName(tops.select(*parents)).groupBy(*_DIGEST)
    children = children.agg(F.count("*").alias("n_children"))
    counted = cut_lineage(nodes.join(children, _DIGEST, "left").join(sums, _DIGEST).na.fill(0, ["n_children"]))
    digests = _members_digests(members.where("ends").select(*_DIGEST, "conv_id"))
    full = counted.join(digests, _DIGEST, "left").withColumn("ends_sha256", F.coalesce("ends_sha256", no_members))
    wanted = ["depth", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]
    below = full.select(F.col("first_conv").alias("conv_id"), *wanted, *parents).unionByName(
        tops.select("conv_id", "depth", *alone, *parents)
    )
    above = counted.select(*_DIGEST, F.col("first_conv").alias("parent_conv_id"), F.col("n_children").alias("n_below"))
    below = join_counted(below, above, _DIGEST, "n_below", heavy_rows, "left")
    # A parent that only this conversation has is not among the shared ones.
    parent = F.when(F.col("depth") > 0, F.coalesce("parent_conv_id", "conv_id")).alias("parent_conv_id")
    return below.select("conv_id", "depth", parent, *wanted[1:]).unionByName(tails)
