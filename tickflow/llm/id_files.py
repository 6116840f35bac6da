"""Token ids of a corpus in compact files, in document order.

``write_token_ids`` encodes every whole text, closes each document with an end
id and writes all ids as one sequence in ascending order of document ids;
``read_token_ids`` gives them back per document, ``token_ids_between`` any
stretch of the sequence. The files are Parquet tables, so Spark commits them
whole on any storage. Each row is a segment of whole documents with:

* shard, segment: where the segment stands; shards follow each other in
  document order, and so do the segments of a shard
* first_id, n_ids: ids of the shard before the segment, and ids in it
* doc_ids, doc_tokens: its documents in order, and how many ids each has
* packed: the ids, packed as ``pack_ids`` describes

Null and empty texts hold the end id alone. Rows with the same document id
stand in the order of their texts, so copies are kept. A very long text is a
segment of its own. An empty table gives files without rows; columns other
than the id and the text are left out, whatever their names.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickflow.llm.bpe import read_definition, vocabulary
from tickflow.llm.text_arrays import chunks, ranges
from tickflow.llm.token_ids import binary_rows, texts_of
from tickflow.sources.storage import run_dir
from tickflow.sources.tables import read_table

#: Ids of a block, which share a smallest id and a width.
BLOCK = 1024

#: A segment is closed once it holds this many ids.
SEGMENT_IDS = 64 * BLOCK

#: Share of a block's ids that its width must hold; the others are exceptions.
PACKED_SHARE = 0.98

_LANES = BLOCK // 32
_HEADER = 2


def _pack_block_rows(values: np.ndarray, width: int) -> np.ndarray:
    """Pack rows of BLOCK values below 2**width into rows of ``width * BLOCK / 32`` words."""
    steps = values.reshape(-1, 32, _LANES)
    words = np.zeros((len(steps), width, _LANES), dtype=np.uint32)
    for step in range(32 if width else 0):
        at, shift = divmod(step * width, 32)
        words[:, at] |= steps[:, step] << shift
        if shift + width > 32:
            words[:, at + 1] |= steps[:, step] >> (32 - shift)
    return words.reshape(len(steps), width * _LANES)


def _unpack_block_rows(words: np.ndarray, width: int) -> np.ndarray:
    steps = np.zeros((len(words), 32, _LANES), dtype=np.uint32)
    words = words.reshape(len(words), width, _LANES)
    for step in range(32 if width else 0):
        at, shift = divmod(step * width, 32)
        steps[:, step] = words[:, at] >> shift
        if shift + width > 32:
            steps[:, step] |= words[:, at + 1] << (32 - shift)
    return steps.reshape(len(words), BLOCK) & np.uint32((1 << width) - 1)


def pack_ids(ids: np.ndarray) -> bytes:
    """Pack ids (unsigned 32-bit integers) into little-endian 32-bit words.

    First comes the number of ids, then the index: where each block begins,
    in words after the index, with the end. A block holds its smallest id,
    its width and number of exceptions (``width + 64 * exceptions``), the
    lowest ``width`` bits of each id less the smallest, and the exceptions: all
    their places in the block, then all their values less the smallest id.
    The width is the least that holds PACKED_SHARE of the block.
    """
    count = len(ids)
    blocks = -(-count // BLOCK)
    if not blocks:
        return np.zeros(2, dtype="<u4").tobytes()
    padded = np.full(blocks * BLOCK, ids[-1], dtype=np.uint32)
    padded[:count] = ids
    values = padded.reshape(blocks, BLOCK)
    smallest = values.min(axis=1)
    values = values - smallest[:, None]
    place = int(np.ceil(PACKED_SHARE * BLOCK)) - 1
    widths = np.frexp(np.partition(values, place, axis=1)[:, place].astype(np.float64))[1].astype(np.int64)
    block, spot = np.nonzero(values >> np.minimum(widths, 31)[:, None].astype(np.uint32))
    outside = widths[block] < 32
    block, spot = block[outside], spot[outside]
    exceptions = np.bincount(block, minlength=blocks)
    starts = np.concatenate([[0], np.cumsum(_HEADER + widths * _LANES + 2 * exceptions)])
    words = np.zeros(starts[-1], dtype=np.uint32)
    words[starts[:-1]] = smallest
    words[starts[:-1] + 1] = widths + 64 * exceptions
    for width in np.unique(widths):
        rows = np.flatnonzero(widths == width)
        lowest = values[rows] & np.uint32((1 << int(width)) - 1)
        words[starts[rows, None] + _HEADER + np.arange(width * _LANES)] = _pack_block_rows(lowest, int(width))
    nth = np.arange(len(block)) - np.repeat(np.cumsum(exceptions) - exceptions, exceptions)
    at = starts[block] + _HEADER + widths[block] * _LANES + nth
    words[at] = spot
    words[at + exceptions[block]] = values[block, spot]
    return np.concatenate([[count], starts, words]).astype("<u4").tobytes()


def unpack_ids(packed: bytes, begin: int = 0, end: int | None = None) -> np.ndarray:
    """The ids from place ``begin`` up to ``end``; only the blocks that hold them are read."""
    words = np.frombuffer(packed, dtype="<u4").astype(np.uint32, copy=False)
    count = int(words[0])
    end = count if end is None else min(end, count)
    if begin >= end:
        return np.zeros(0, dtype=np.uint32)
    index = words[1 : 2 + -(-count // BLOCK)].astype(np.int64)
    words = words[1 + len(index) :]
    first = begin // BLOCK
    starts = index[first : -(-end // BLOCK)]
    widths, exceptions = (words[starts + 1] % 64).astype(np.int64), (words[starts + 1] // 64).astype(np.int64)
    values = np.zeros((len(starts), BLOCK), dtype=np.uint32)
    for width in np.unique(widths):
        rows = np.flatnonzero(widths == width)
        values[rows] = _unpack_block_rows(words[starts[rows, None] + _HEADER + np.arange(width * _LANES)], int(width))
    at = ranges(starts + _HEADER + widths * _LANES, exceptions)
    block = np.repeat(np.arange(len(starts)), exceptions)
    values[block, words[at]] = words[at + exceptions[block]]
    values += words[starts][:, None]
    return values.ravel()[begin - first * BLOCK : end - first * BLOCK]


def write_token_ids(
    docs: DataFrame, path: str, definition: str, end_id: int = 0, id_column: str = "doc_id", text_column: str = "text"
) -> None:
    """Encode all texts and write their ids to ``path``, which must not exist yet.

    Documents are dealt to tasks by ranges of their ids, so that the files are
    in order and no task holds more than its range, one batch at a time.
    """
    rows = docs.select(F.col(id_column).alias("doc_id"), F.col(text_column).alias("text"))
    kind = rows.schema["doc_id"].dataType.simpleString()
    ordered = rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    schema = (
        f"shard int, segment int, first_id long, n_ids long, doc_ids array<{kind}>, doc_tokens array<long>, packed binary"
    )

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocab = vocabulary(definition)
        names = ["shard", "segment", "first_id", "n_ids", "doc_ids", "doc_tokens", "packed"]
        segment = first_id = 0
        held_docs: list[pa.Array] = []
        held_sizes: list[np.ndarray] = []
        held_ids: list[np.ndarray] = []

        def close() -> pa.RecordBatch:
            ids, sizes = np.concatenate(held_ids), np.concatenate(held_sizes)
            doc_ids = pa.concat_arrays(held_docs)
            whole = pa.array([0, len(sizes)], pa.int32())
            columns = [
                pa.array([shard], pa.int32()), pa.array([segment], pa.int32()), pa.array([first_id], pa.int64()),
                pa.array([len(ids)], pa.int64()), pa.ListArray.from_arrays(whole, doc_ids),
                pa.ListArray.from_arrays(whole, pa.array(sizes, pa.int64())), pa.array([pack_ids(ids)], pa.binary()),
            ]
            return pa.RecordBatch.from_arrays(columns, names)

        for batch in chunks(batches, "text"):
            shard = batch.column("shard")[0].as_py()
            ids, first = vocab.encode(texts_of(batch))
            ids = np.insert(ids, first[1:], end_id).astype(np.uint32)
            first = first + np.arange(len(first))
            row = 0
            while row < batch.num_rows:
                # Whole documents up to the size of a segment, one at least.
                space = SEGMENT_IDS - sum(map(len, held_ids))
                last = max(row + 1, int(np.searchsorted(first, first[row] + space, side="right")) - 1)
                held_docs.append(batch.column("doc_id").slice(row, last - row))
                held_sizes.append(np.diff(first[row : last + 1]))
                held_ids.append(ids[first[row] : first[last]])
                row = last
                if sum(map(len, held_ids)) >= SEGMENT_IDS or row < batch.num_rows:
                    yield close()
                    first_id += sum(map(len, held_ids))
                    segment += 1
                    held_docs, held_sizes, held_ids = [], [], []
        if held_ids:
            yield close()

    numbered = ordered.withColumn("shard", F.spark_partition_id())
    numbered.mapInArrow(encode, schema).write.mode("errorifexists").parquet(path)


def _placed_segments(spark: SparkSession, path: str) -> DataFrame:
    """Segments with ``begin``, the ids of the whole corpus before each; shards are as few as the tasks that wrote them."""
    segments = spark.read.parquet(path)
    sizes = segments.groupBy("shard").agg(F.sum("n_ids").alias("size"))
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    begins = sizes.select("shard", F.coalesce(F.sum("size").over(before), F.lit(0)).alias("begin"))
    return segments.join(F.broadcast(begins), "shard").withColumn("begin", F.col("begin") + F.col("first_id"))


def read_token_ids(spark: SparkSession, path: str) -> DataFrame:
    """Every document's ids as written: doc_id, start (ids of all documents before it), n_tokens, token_ids (binary)."""
    segments = _placed_segments(spark, path).select("begin", "doc_ids", "doc_tokens", "packed")
    kind = segments.schema["doc_ids"].dataType.elementType.simpleString()

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                sizes = batch.column("doc_tokens")[row].values.to_numpy()
                first = np.concatenate([[0], np.cumsum(sizes)])
                ids = unpack_ids(batch.column("packed")[row].as_py()).astype("<u4")
                start = first[:-1] + batch.column("begin")[row].as_py()
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_ids")[row].values, pa.array(start), pa.array(sizes), binary_rows(ids, first)],
                    ["doc_id", "start", "n_tokens", "token_ids"],
                )

    return segments.mapInArrow(decode, f"doc_id {kind}, start long, n_tokens long, token_ids binary")


def token_ids_between(spark: SparkSession, path: str, begin: int, end: int) -> DataFrame:
    """The ids from place ``begin`` up to ``end`` of the whole sequence, in pieces: start, token_ids (binary).

    Only the segments and blocks that hold them are unpacked, so a training
    job can read its share of a large corpus.
    """
    segments = _placed_segments(spark, path).where((F.col("begin") < end) & (F.col("begin") + F.col("n_ids") > begin))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, packed in zip(batch.column("begin").to_pylist(), batch.column("packed").to_pylist()):
                ids = unpack_ids(packed, max(0, begin - at), end - at)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([max(at, begin)]), pa.array([ids.astype("<u4").tobytes()], pa.binary())], ["start", "token_ids"]
                )

    return segments.select("begin", "packed").mapInArrow(cut, "start long, token_ids binary")


def stored_token_ids(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write the ids of all documents, read the files back and report what they hold per document.

    Returns doc_id, start, n_tokens and ids_crc32, a checksum of the ids as
    little-endian unsigned 32-bit integers, so that two copies of a corpus can
    be compared without moving either.
    """
    output_dir = output_dir or run_dir(spark, "token-ids")
    write_token_ids(read_table(spark, tables_dir, "documents"), output_dir, read_definition("byte_bpe_50k.json", tokenizer_dir))
    return read_token_ids(spark, output_dir).select("doc_id", "start", "n_tokens", F.crc32("token_ids").alias("ids_crc32"))
