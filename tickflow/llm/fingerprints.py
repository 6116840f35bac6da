"""Document fingerprints by consistent weighted sampling.

A text is a set of words, each weighted by the characters that it fills. For
every sample each word draws, from its own hash, two gamma numbers r and c and
a uniform b; with t = floor(ln(weight) / r + b) the word's rank is
ln(c) - r * (t - b + 1), and the lowest rank is the sample. Two texts agree in a
sample with the probability of their generalised Jaccard similarity: the sum of
the smaller weights over the sum of the larger. Everything is built from
DataFrame functions; the gamma numbers are looked up in a table of quantiles.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickflow.sources.tables import read_table

#: Samples in a fingerprint; likeness then has a standard error of at most 0.045.
SAMPLES = 128
#: Samples drawn in one row of an aggregation, few enough for compiled code.
BLOCK = 16
#: Quantiles of the gamma distribution with shape 2, as a power of two.
QUANTILE_BITS = 14

_WHITE = " \t\n\x0b\f\r"


def gamma_quantiles() -> np.ndarray:
    """Middle quantiles of the gamma distribution with shape 2 and scale 1, by bisection."""
    share = (np.arange(1 << QUANTILE_BITS) + 0.5) / (1 << QUANTILE_BITS)
    low, high = np.zeros(len(share)), np.full(len(share), 60.0)
    for _ in range(60):
        middle = (low + high) / 2
        below = 1 - (1 + middle) * np.exp(-middle) < share
        low, high = np.where(below, middle, low), np.where(below, high, middle)
    return (low + high) / 2


def weighted_samples(words: DataFrame, keys: list[str], samples: int = SAMPLES) -> DataFrame:
    """One array of samples, as 32-bit hashes, per group of ``keys``; ``words`` has a hash ``word`` and a positive ``weight`` per row.

    The number of samples is a multiple of ``BLOCK``.
    """
    quantiles = gamma_quantiles()
    table = words.sparkSession.createDataFrame(
        [(quantiles.tolist(), np.log(quantiles).tolist())], "r array<double>, log_c array<double>"
    )
    r_of, log_c_of = table.select("r").scalar(), table.select("log_c").scalar()
    last = (1 << QUANTILE_BITS) - 1

    def rank(number: int) -> Column:
        drawn = F.xxhash64(F.lit(number), "block", "word")
        r = F.get(r_of, drawn.bitwiseAND(last).cast("int"))
        log_c = F.get(log_c_of, F.shiftrightunsigned(drawn, QUANTILE_BITS).bitwiseAND(last).cast("int"))
        uniform_bits = 64 - 2 * QUANTILE_BITS
        b = F.shiftrightunsigned(drawn, 2 * QUANTILE_BITS) * 2.0**-uniform_bits
        return log_c - r * (F.floor(F.col("log_weight") / r + b) - b + 1)

    ranked = words.withColumn("log_weight", F.log("weight")).withColumn("block", F.explode(F.sequence(F.lit(1), F.lit(samples // BLOCK))))
    lowest = ranked.groupBy(*keys, "block").agg(*[F.min(rank(i)).alias(f"s{i}") for i in range(BLOCK)])
    blocks = lowest.select(*keys, F.struct("block", F.array(*[F.hash(f"s{i}") for i in range(BLOCK)]).alias("samples")).alias("drawn"))
    in_order = F.array_sort(F.collect_list("drawn"))
    return blocks.groupBy(*keys).agg(F.flatten(in_order.getField("samples")).alias("samples"))


def likeness(one: Column, other: Column) -> Column:
    """Share of equal samples: an estimate of the generalised Jaccard similarity."""
    equal = F.zip_with(one, other, lambda a, b: (a == b).cast("double"))
    return F.aggregate(equal, F.lit(0.0), lambda total, x: total + x) / F.size(one)


def as_text(samples: Column) -> Column:
    """Eight hexadecimal digits per sample."""
    digits = F.transform(samples, lambda x: F.lpad(F.hex(x.cast("long").bitwiseAND(0xFFFFFFFF)), 8, "0"))
    return F.lower(F.array_join(digits, ""))


def bounds_below(value: Column, bounds: list[int]) -> Column:
    """How many of the ascending ``bounds`` are less than a value, by binary search."""
    if not bounds:
        return F.lit(0)
    steps = F.lit([1 << i for i in reversed(range(len(bounds).bit_length()))])
    ascending = F.lit(bounds)
    onward = lambda at, step: F.when(F.get(ascending, at + step - 1) < value, at + step).otherwise(at)
    return F.aggregate(steps, F.lit(0), onward)


def with_next_text(docs: DataFrame, parts: int) -> DataFrame:
    """Every text next to the one that follows by descending id; after the last comes the first.

    Rows are dealt by ranges of ids that hold about equally many (column part). Each range also holds the
    first text of the range below it, marked as a visitor.
    """
    shares = [i / parts for i in range(1, parts)] + [1.0]
    high, bounds = docs.agg(F.max("doc_id"), F.percentile_approx("doc_id", shares, max(10000, 10 * parts))).first()
    part = bounds_below(F.col("doc_id"), bounds or [])
    placed = docs.withColumn("part", part)
    tops = placed.groupBy("part").agg(F.max("doc_id").alias("top"))
    # One row per range of ids.
    order = Window.orderBy("part")
    visits = tops.select(F.col("part").alias("to"), F.coalesce(F.lag("top").over(order), F.lit(high)).alias("doc_id"))
    visitors = docs.join(F.broadcast(visits), "doc_id").select("doc_id", "text", F.col("to").alias("part"), F.lit(True).alias("visitor"))
    rows = placed.select("doc_id", "text", "part", F.lit(False).alias("visitor")).union(visitors).repartition(parts, "part")
    following = Window.partitionBy("part").orderBy("visitor", F.desc("doc_id"))
    return rows.withColumn("next_text", F.coalesce(F.lead("text").over(following), F.lit("")))


def document_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint every document and an edited copy, to see how likeness falls with edits.

    In the edited copy the second half of the text is replaced by the beginning
    of the next document (by descending id). Returns doc_id, n_chars,
    edited_sha256, fingerprint, edited_fingerprint, near_edited and near_next
    (likeness to the edited copy and to the next document). Null counts as
    empty; a text without words is like no text but others without words. An
    empty table gives an empty result.
    """
    docs = read_table(spark, tables_dir, "documents").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    # Words are counted inside these parts; small ones keep the counts in memory.
    rows = with_next_text(docs, 4 * int(spark.conf.get("spark.sql.shuffle.partitions")))
    half = F.floor(F.char_length("text") / 2).cast("int")
    edited = F.concat(F.expr("left(text, char_length(text) - cast(floor(char_length(text) / 2) AS INT))"), F.left("next_text", half))
    rows = rows.withColumn("edited", edited)

    place = ["part", "visitor", "doc_id", "is_edited"]
    both = F.explode(F.array(F.struct(F.lit(False).alias("is_edited"), "text"), F.struct(F.lit(True).alias("is_edited"), F.col("edited").alias("text"))))
    texts = rows.select("part", "visitor", "doc_id", both.alias("copy")).select("part", "visitor", "doc_id", "copy.*")
    words = texts.select(*place, F.explode(F.split(F.btrim(F.lower("text"), F.lit(_WHITE)), r"[\x09-\x0D ]+")).alias("word"))
    words = words.select(*place, F.xxhash64("word").alias("word"), F.greatest(F.char_length("word"), F.lit(1)).alias("size"))
    weights = words.groupBy(*place, "word").agg(F.sum("size").alias("weight"))
    samples = weighted_samples(weights, place)

    own = lambda is_edited: F.max(F.when(F.col("is_edited") == is_edited, F.col("samples")))
    prints = samples.groupBy("part", "visitor", "doc_id").agg(own(False).alias("own"), own(True).alias("edited"))
    following = Window.partitionBy("part").orderBy("visitor", F.desc("doc_id"))
    prints = prints.withColumn("next", F.lead("own").over(following)).where("NOT visitor").select(
        "doc_id", "own", "edited", likeness(F.col("own"), F.col("edited")).alias("near_edited"), likeness(F.col("own"), F.col("next")).alias("near_next")
    )
    facts = rows.where("NOT visitor").select(
        "doc_id", F.char_length("text").cast("long").alias("n_chars"), F.sha2(F.col("edited").cast("binary"), 256).alias("edited_sha256")
    )
    return facts.join(prints, "doc_id").select(
        "doc_id",
        "n_chars",
        "edited_sha256",
        as_text(F.col("own")).alias("fingerprint"),
        as_text(F.col("edited")).alias("edited_fingerprint"),
        "near_edited",
        "near_next",
    )
