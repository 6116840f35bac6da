"""Token counts of whole documents, without their ids.

A text's count is the sum, over its distinct pre-tokens, of how often each
stands in the text times how many pieces it has. Pieces are counted once per
distinct pre-token that a worker meets and joined to the texts inside the task,
so no row leaves its partition. Null and empty texts have no tokens; a special
token's string inside a text counts as that one token. Columns other than the
id and the text are left out, and an empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickflow.llm.bpe import read_definition, vocabulary
from tickflow.llm.text_arrays import chunks
from tickflow.llm.token_ids import texts_of
from tickflow.sources.tables import read_table


def count_tokens(docs: DataFrame, definition: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Size of every text in bytes and tokens: doc_id, n_bytes, n_tokens."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocab = vocabulary(definition)
        for batch in chunks(batches, "text"):
            counts = vocab.count(texts_of(batch))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("n_bytes"), pa.array(counts, pa.int64())],
                ["doc_id", "n_bytes", "n_tokens"],
            )

    size = F.coalesce(F.octet_length(text_column), F.lit(0)).cast("long")
    rows = docs.select(F.col(id_column).alias("doc_id"), F.col(text_column).alias("text"), size.alias("n_bytes"))
    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(count, f"doc_id {kind}, n_bytes long, n_tokens long")


def document_token_counts(
    spark: SparkSession, tables_dir: str, limit: int = 512, tokenizer_dir: str | None = None
) -> DataFrame:
    """Token count of every document, and whether it is over a model's limit of tokens."""
    definition = read_definition("byte_bpe_50k.json", tokenizer_dir)
    counts = count_tokens(read_table(spark, tables_dir, "documents"), definition)
    return counts.withColumn("over_limit", F.col("n_tokens") > limit)
