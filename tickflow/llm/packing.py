"""Pack documents into training sequences under several limits at once.

A sequence holds at most ``max_tokens`` tokens, ``max_segments`` pieces of
documents and ``max_loss_tokens`` tokens that bear loss. Sequences are filled
one after another: of all waiting documents that still fit, the one whose
demand has the largest dot product with the room that is left goes in. When
none fits, the document that can give the longest piece is cut. A sequence
that closes short is divided into sequences of power-of-two length, which need
no padding.

Each task packs its own documents in blocks of bounded size and carries what
does not fill a sequence into the next block, so nothing is shuffled.

Null and empty texts consist of their end token alone. Copies are packed like
other rows. Columns other than those named are left out of the result; an
empty table gives no pieces.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickflow.llm.bpe import read_definition, vocabulary
from tickflow.llm.text_arrays import chunks
from tickflow.llm.token_ids import binary_rows, texts_of
from tickflow.sources.tables import read_table

#: Documents that are weighed against each other at once.
BLOCK_ROWS = 1024


@dataclass(frozen=True)
class Limits:
    max_tokens: int = 2048
    max_segments: int = 256
    max_loss_tokens: int = 2048


@dataclass
class Piece:
    """Tokens [start, end) of a document; those before ``prompt`` bear no loss."""

    row: int
    start: int
    end: int
    prompt: int = 0


def fill_sequences(pieces: list[Piece], limits: Limits) -> tuple[list[list[Piece]], list[Piece]]:
    """Full sequences made of ``pieces``, and the pieces of the last sequence if there is room left in it."""
    start = np.array([p.start for p in pieces], dtype=np.int64)
    end = np.array([p.end for p in pieces], dtype=np.int64)
    prompt = np.array([p.prompt for p in pieces], dtype=np.int64)
    row = np.array([p.row for p in pieces], dtype=np.int64)
    caps = np.array([limits.max_tokens, limits.max_segments, limits.max_loss_tokens], dtype=np.float64)
    waiting, full = int((end > start).sum()), []
    while waiting:
        room, sequence = caps.copy(), []
        while waiting and room[0] >= 1 and room[1] >= 1:
            size = end - start
            loss = end - np.maximum(start, np.minimum(prompt, end))
            fits = (size > 0) & (size <= room[0]) & (loss <= room[2])
            if fits.any():
                weight = room / caps / caps
                at = int(np.where(fits, size * weight[0] + weight[1] + loss * weight[2], -1).argmax())
                take = int(size[at])
            else:
                most = np.minimum(np.minimum(size, room[0]), np.maximum(prompt - start, 0) + room[2])
                at = int(most.argmax())
                take = int(most[at])
                if take < 1:
                    break
            piece = Piece(int(row[at]), int(start[at]), int(start[at]) + take, int(prompt[at]))
            sequence.append(piece)
            room -= (take, 1, piece.end - max(piece.start, min(piece.prompt, piece.end)))
            start[at] += take
            waiting -= int(start[at] == end[at])
        if not waiting and room[0] >= 1 and room[1] >= 1 and room[2] >= 1:
            return full, sequence
        full.append(sequence)
    return full, []


def without_padding(sequence: list[Piece], limits: Limits) -> Iterator[list[Piece]]:
    """The sequence itself if it is full, else its tokens in sequences of power-of-two length."""
    left = sum(p.end - p.start for p in sequence)
    if left == limits.max_tokens:
        yield sequence
        return
    rest = list(reversed(sequence))
    while left:
        size = 1 << (left.bit_length() - 1)
        left -= size
        part = []
        while size:
            piece = rest.pop()
            take = min(size, piece.end - piece.start)
            part.append(Piece(piece.row, piece.start, piece.start + take, piece.prompt))
            if piece.start + take < piece.end:
                rest.append(Piece(piece.row, piece.start + take, piece.end, piece.prompt))
            size -= take
        yield part


def pack_documents(
    docs: DataFrame,
    definition: str,
    end_id: int = 1,
    limits: Limits = Limits(),
    id_column: str = "doc_id",
    text_column: str = "text",
    prompt_tokens_column: str | None = None,
) -> DataFrame:
    """Encode every whole text, end it with ``end_id`` and place all its ids in sequences.

    ``prompt_tokens_column`` gives how many leading tokens of a document bear
    no loss (null or no column: none). Returns one row per piece: doc_id,
    start and length (in the document's ids), doc_tokens, token_ids (binary,
    little-endian unsigned 32-bit), sequence_id and offset (in the sequence).
    """
    prompt = F.lit(0) if prompt_tokens_column is None else F.coalesce(prompt_tokens_column, F.lit(0))
    rows = docs.select(
        F.col(id_column).alias("doc_id"), F.col(text_column).alias("text"), prompt.cast("long").alias("prompt")
    )
    kind = rows.schema["doc_id"].dataType.simpleString()

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocab = vocabulary(definition)
        next_id = TaskContext.get().partitionId() << 33
        # Documents with tokens that are not in a sequence yet: their id and their token ids.
        open_rows: list[tuple[pa.Scalar, np.ndarray]] = []
        carried: list[Piece] = []
        id_type = None

        def written(sequences: list[list[Piece]]) -> pa.RecordBatch:
            nonlocal next_id
            out = [(p, next_id + i) for i, sequence in enumerate(sequences) for p in sequence]
            next_id += len(sequences)
            lengths = np.array([p.end - p.start for p, _ in out], dtype=np.int64)
            heads = np.cumsum([0] + [len(s) for s in sequences])[:-1]
            before = np.cumsum(lengths) - lengths
            offset = before - np.repeat(before[heads], [len(s) for s in sequences])
            ids = np.concatenate([open_rows[p.row][1][p.start : p.end] for p, _ in out])
            return pa.RecordBatch.from_arrays(
                [
                    pa.array([open_rows[p.row][0] for p, _ in out], id_type),
                    pa.array([p.start for p, _ in out], pa.int64()),
                    pa.array(lengths, pa.int64()),
                    pa.array([len(open_rows[p.row][1]) for p, _ in out], pa.int64()),
                    binary_rows(ids, np.append(before, lengths.sum())),
                    pa.array([i for _, i in out], pa.int64()),
                    pa.array(offset, pa.int64()),
                ],
                ["doc_id", "start", "length", "doc_tokens", "token_ids", "sequence_id", "offset"],
            )

        for chunk in chunks(batches, "text"):
            id_type = chunk.schema.field("doc_id").type
            for begin in range(0, chunk.num_rows, BLOCK_ROWS):
                batch = chunk.slice(begin, BLOCK_ROWS)
                ids, first = vocab.encode(texts_of(batch))
                ids = np.insert(ids.astype("<u4"), first[1:], end_id)
                first = first + np.arange(len(first))
                kept = sorted({p.row for p in carried})
                place = {row: i for i, row in enumerate(kept)}
                open_rows = [open_rows[row] for row in kept]
                carried = [Piece(place[p.row], p.start, p.end, p.prompt) for p in carried]
                for doc_id, a, b, prompt_tokens in zip(
                    batch.column("doc_id").to_pylist(), first[:-1], first[1:], batch.column("prompt").to_pylist()
                ):
                    carried.append(Piece(len(open_rows), 0, int(b - a), max(0, prompt_tokens)))
                    open_rows.append((doc_id, ids[a:b]))
                full, carried = fill_sequences(carried, limits)
                if full:
                    yield written([part for sequence in full for part in without_padding(sequence, limits)])
        if carried:
            yield written(list(without_padding(carried, limits)))

    return rows.mapInArrow(
        pack,
        f"doc_id {kind}, start long, length long, doc_tokens long, token_ids binary, sequence_id long, offset long",
    )


def packed_documents(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Where every piece of every document lies in the packed sequences, with a checksum of its ids."""
    definition = read_definition("byte_bpe_50k.json", tokenizer_dir)
    pieces = pack_documents(read_table(spark, tables_dir, "documents"), definition)
    return pieces.select(
        "doc_id", "start", "length", F.crc32("token_ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )
