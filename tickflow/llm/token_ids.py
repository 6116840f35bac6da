"""Token ids of whole documents, and the text that the ids stand for.

Each text is encoded by merging ranks over contiguous parts (see ``bpe``);
its ids come as little-endian unsigned 32-bit integers in a binary column,
which Parquet and Arrow store compactly. Null and empty texts have no ids and
decode to the empty text. Rows are independent: copies give equal results,
an empty table gives an empty one, and columns other than the id and the text
are left out of the result, whatever their names.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickflow.llm.bpe import read_definition, vocabulary
from tickflow.llm.text_arrays import chunks
from tickflow.sources.tables import read_table


def texts_of(batch: pa.RecordBatch, column: str = "text") -> list[str]:
    """The texts of a batch; null counts as empty."""
    return [t or "" for t in batch.column(column).to_pylist()]


def binary_rows(values: np.ndarray, first: np.ndarray) -> pa.Array:
    """One binary value per row from flat ``values`` and the place where each row begins (with the end)."""
    offsets = (first * values.itemsize).astype(np.int64)
    flat = pa.LargeBinaryArray.from_buffers(
        pa.large_binary(), len(first) - 1, [None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(values))]
    )
    return flat.cast(pa.binary())


def encode_documents(docs: DataFrame, definition: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Encode every whole text and decode it again.

    Returns doc_id (the id column's type), token_ids (binary) and decoded (string).
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocab = vocabulary(definition)
        for batch in chunks(batches, "text"):
            ids, first = vocab.encode(texts_of(batch))
            decoded = [vocab.decode(ids[a:b]) for a, b in zip(first[:-1], first[1:])]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), binary_rows(ids.astype("<u4"), first), pa.array(decoded, pa.string())],
                ["doc_id", "token_ids", "decoded"],
            )

    rows = docs.select(F.col(id_column).alias("doc_id"), F.col(text_column).alias("text"))
    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(encode, f"doc_id {kind}, token_ids binary, decoded string")


def token_id_digests(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token count and digests of ids and decoded text of every document.

    The digests let two runs, or two tokenizer versions, be compared without
    keeping either's ids: doc_id, n_tokens, ids_sha256, decoded_sha256.
    """
    definition = read_definition("word_bpe_49k.json", tokenizer_dir)
    encoded = encode_documents(read_table(spark, tables_dir, "documents"), definition)
    return encoded.select(
        "doc_id",
        (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )
