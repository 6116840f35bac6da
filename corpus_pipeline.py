"""Turn raw documents into packed training sequences, in four stages.

Documents whose language is not recognised go; lines that repeat earlier ones
go, and with them documents of which nothing is left; of documents that share
four fifths of their five-word shingles one stays; the rest is packed. Each stage
works on everything that the one before it kept. ``run`` writes every stage's
result to the shared checkpoint folder and reads it again, so a lost executor
costs at most one stage's work.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickflow.llm.bpe import read_definition
from tickflow.llm.languages import UNDETERMINED, identify, train
from tickflow.llm.packing import pack_documents
from tickflow.llm.repeated_lines import drop_repeated_lines
from tickflow.llm.shared_shingles import similar_documents
from tickflow.sources.storage import run_dir
from tickflow.sources.tables import read_table


def keep_known_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents in one of the languages of the labelled documents; ``lang`` becomes the recognised one.

    Texts that are null or have no letters are in none.
    """
    found = identify(docs, train(docs)).where(F.col("lang_pred") != UNDETERMINED)
    kept = docs.join(found.select("doc_id", "lang_pred"), "doc_id")
    return kept.withColumn("lang", F.col("lang_pred")).select(*docs.columns)


def remove_repeated_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents with what is left of their text; those left without any word go."""
    left = drop_repeated_lines(docs).where(F.col("text").rlike(r"[^\x09-\x0D\x20]"))
    return left.withColumn("n_chars", F.char_length("text").cast("long")).select(*docs.columns)


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document, the one with the smallest id, of each group of near copies."""
    groups = similar_documents(docs)
    return docs.join(groups.where("doc_id = component_id").select("doc_id"), "doc_id", "left_semi").select(*docs.columns)


def pack(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Where every piece of every document lies in the packed sequences, with its token ids."""
    return pack_documents(docs, read_definition("byte_bpe_50k.json"))


STAGES = [
    ("language", keep_known_languages),
    ("lines", remove_repeated_lines),
    ("near copies", keep_one_of_similar),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table and return the last one's result."""
    docs = read_table(spark, sf_dir, "documents")
    folder = run_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
