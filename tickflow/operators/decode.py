"""Decoding raw topic records into typed ticks.

A message is one (topic, partition, offset). A landing may copy a record
twice; such copies are identical in every column, so removing them is a
``distinct`` over the kept columns, which Spark runs as a hash aggregate
(``dropDuplicates`` on a key would fall back to a sort-based aggregate for
string columns). Rows are dealt out by position first: nearly all differ, so
a table of them in every reading task would only fill its memory.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickflow.functions.json_codec import (
    NO_REAL_TIME,
    field_kinds,
    parse_json,
    parse_wire_time,
    rejection_reason,
    tick_values,
    wire_parts,
    wire_values,
)
from tickflow.operators.sizing import tasks_for
from tickflow.schema import MESSAGE_KEY, TICK_FIELDS

_PARSED = "_parsed"
_PARTS = "_parts"


def drop_repeated(messages: DataFrame, source: DataFrame | None = None) -> DataFrame:
    """One row per (topic, partition, offset); resends under new offsets stay.

    A task holds the rows dealt to it, so large tables get more tasks. Rows are
    counted in ``source``, the stored table that ``messages`` are made from.
    """
    tasks = tasks_for(source or messages)
    return messages.repartition(*([tasks] if tasks else []), *MESSAGE_KEY).distinct()


def with_decoded(messages: DataFrame) -> DataFrame:
    """Add the seven typed tick fields and ``reason`` (null for a good tick) to raw records.

    A text in plain wire form is cut into its fields; any other one is parsed
    once, in its own projection. The next projection
    reads every field's JSON type and typed value once, and the one after
    parses the time, so the rejection reason only compares columns. The
    typed row is then emitted through a one-row ``inline`` generator: a
    later filter on ``reason`` cannot be pushed below a generator, so it
    never re-parses the message inside the filter.
    """
    cut = messages.withColumn(_PARTS, wire_parts(F.col("value")))
    plain = F.col(_PARTS).isNotNull()
    staged = cut.withColumn(_PARSED, F.when(~plain, parse_json(F.col("value"))))
    kinds = {f"_kind_{name}": kind for name, kind in field_kinds(F.col(_PARSED)).items()}
    wire = wire_values(F.col(_PARTS))
    values = {f"_val_{name}": F.when(plain, wire[name]).otherwise(v) for name, v in tick_values(F.col(_PARSED)).items()}
    typed = staged.select(
        *messages.columns,
        plain.alias("_plain"),
        F.col(_PARSED).isNotNull().alias("_parsed_ok"),
        *[c.alias(n) for n, c in kinds.items()],
        *[c.alias(n) for n, c in values.items()],
    ).withColumn("_val_last_trade_time", parse_wire_time(F.col("_val_time_text")))
    reason = rejection_reason(
        F.col("value"),
        F.col("_parsed_ok"),
        {name: F.col(f"_kind_{name}") for name in TICK_FIELDS},
        F.col("_val_price"),
        F.col("_val_time_text"),
        F.col("_val_last_trade_time"),
    )
    # A plain text can only name a time that does not exist.
    reason = F.when(F.col("_plain") & F.col("_val_last_trade_time").isNotNull(), F.lit(None)).when(
        F.col("_plain"), F.lit(NO_REAL_TIME)
    ).otherwise(reason)
    keep = [c for c in messages.columns if c not in TICK_FIELDS]
    record = F.struct(
        *[F.col(f"_val_{name}").alias(name) for name in TICK_FIELDS], reason.alias("reason")
    )
    return typed.select(*keep, F.inline(F.array(record)))


def good_ticks(messages: DataFrame, dedupe: bool = True, fields: Sequence[str] = TICK_FIELDS) -> DataFrame:
    """Typed ticks of the good messages, one row per message.

    Columns: topic, partition, offset, arrival_ts and the tick ``fields``.
    Decoding happens before the copies are removed, so the shuffle carries
    the compact typed row rather than the JSON text. Where it deals rows to
    more than a few hundred tasks, a reading task holds all its rows in memory,
    so jobs name the fields they need: Spark leaves out no column of rows that
    are compared as a whole.
    """
    decoded = with_decoded(messages.select(*MESSAGE_KEY, "arrival_ts", "value"))
    ticks = decoded.where(F.col("reason").isNull()).select(*MESSAGE_KEY, "arrival_ts", *fields)
    return drop_repeated(ticks, messages) if dedupe else ticks


def bad_messages(messages: DataFrame, dedupe: bool = True) -> DataFrame:
    """Messages that are not good ticks, with their position, text and a reason."""
    decoded = with_decoded(messages.select(*MESSAGE_KEY, "arrival_ts", "value"))
    bad = decoded.where(F.col("reason").isNotNull()).select(
        *MESSAGE_KEY, "arrival_ts", "value", "reason"
    )
    return bad.distinct() if dedupe else bad


@contextmanager
def judged_messages(messages: DataFrame, fields: Sequence[str] = TICK_FIELDS) -> Iterator[tuple[DataFrame, DataFrame]]:
    """Good ticks with some of their ``fields``, and bad messages, of one decoding pass, for jobs that write both.

    The judged rows are held in the executors' memory and disks while the
    context is open. Copies are removed after judging, so only bad messages keep
    their text in the shuffle.
    """
    bad = F.col("reason").isNotNull()
    decoded = with_decoded(messages.select(*MESSAGE_KEY, "arrival_ts", "value"))
    judged = drop_repeated(compact(decoded).select(*MESSAGE_KEY, "arrival_ts", *fields, "value", "reason"), messages).persist()
    try:
        yield (
            judged.where(~bad).select(*MESSAGE_KEY, "arrival_ts", *fields),
            judged.where(bad).select(*MESSAGE_KEY, "arrival_ts", "value", "reason"),
        )
    finally:
        judged.unpersist()


def compact(decoded: DataFrame) -> DataFrame:
    """Decoded messages that keep their text only where it is bad."""
    return decoded.withColumn("value", F.when(F.col("reason").isNotNull(), F.col("value")))


def message_quality(messages: DataFrame) -> DataFrame:
    """One row per message: topic, partition, offset, arrival_ts and ``good``.

    Messages are judged before copies are removed, so the shuffle carries
    a flag instead of the message text.
    """
    decoded = with_decoded(messages.select(*MESSAGE_KEY, "arrival_ts", "value"))
    return drop_repeated(decoded.select(*MESSAGE_KEY, "arrival_ts", F.col("reason").isNull().alias("good")), messages)


def with_object_fields(messages: DataFrame) -> DataFrame:
    """Replace ``value`` by ``fields``: the names and value types at the top level of its JSON object.

    Types are string, integer (written without point and exponent), decimal,
    boolean, null, array and object. A name that occurs twice is listed with both
    types; the list is sorted. Null unless the text is one complete JSON object;
    one with an inner object that repeats a name cannot be read either. Every step
    has a projection of its own, so that a text is parsed once.
    """
    rest = [c for c in messages.columns if c != "value"]
    strict = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
    # As in parse_json, a second element shows that the text was one value.
    marked = messages.withColumn("_mark", F.xxhash64("value").cast("string"))
    marked = marked.select(*rest, "_mark", F.concat(F.lit("["), "value", F.lit(',{"'), "_mark", F.lit('":0}]')).alias("_pair"))
    parsed = marked.withColumn("_maps", F.from_json("_pair", "array<map<string,variant>>", strict))
    kind = lambda entry: F.struct(entry["key"].alias("field_name"), F.schema_of_variant(entry["value"]).alias("kind"))
    whole = (F.size("_maps") == 2) & (F.map_keys(F.get("_maps", F.lit(1)))[0] == F.col("_mark"))
    kinds = parsed.select(*rest, "_pair", F.when(whole, F.transform(F.map_entries(F.get("_maps", F.lit(0))), kind)).alias("_kinds"))
    # Only the text of a number beyond 64 bits tells how it was written.
    large = lambda field: field["kind"].rlike(r"^(DOUBLE|DECIMAL\((19|[23][0-9]),0\))$")
    texts = F.map_values(F.get(F.from_json("_pair", "array<map<string,string>>", strict), F.lit(0)))
    read = F.struct("_kinds", F.when(F.exists("_kinds", large), texts).alias("_texts"))
    # Spark moves neither filters nor projections past a generator, and so never parses again.
    written = kinds.select(*rest, F.inline(F.array(read)))

    def named(field: Column, place: Column) -> Column:
        value_type = (
            F.when(large(field), F.when(F.get("_texts", place).rlike("^-?[0-9]+$"), "integer").otherwise("decimal"))
            .when(field["kind"] == "BIGINT", "integer")
            .when(field["kind"] == "VOID", "null")
            .otherwise(F.lower(F.regexp_extract(field["kind"], "^[A-Z]+", 0)))
        )
        return F.struct(field["field_name"], value_type.alias("value_type"))

    return written.select(*rest, F.array_sort(F.array_distinct(F.transform("_kinds", named))).alias("fields"))


def validate_messages(messages: DataFrame) -> DataFrame:
    """Per topic: raw rows, distinct messages, good and bad messages and distinct texts."""
    per_message = (
        messages.groupBy(*MESSAGE_KEY, "value")
        .agg(F.count(F.lit(1)).alias("rows"))
    )
    decoded = with_decoded(per_message)
    good = F.col("reason").isNull()
    return decoded.groupBy("topic").agg(
        F.sum("rows").cast("long").alias("row_count"),
        F.count(F.lit(1)).alias("message_count"),
        F.count_if(good).alias("good_count"),
        F.count_if(~good).alias("bad_count"),
        F.count_distinct("value").alias("distinct_values"),
    )


def dedupe_records(ticks: DataFrame, order: list[str]) -> DataFrame:
    """Keep one tick per distinct seven-field record: the least by ``order``.

    The choice is a ``min`` over a struct of the order columns followed by
    the row's remaining columns, so it is one hash-partitioned aggregation on
    the record with a map-side combine; a hot record is pre-reduced on every
    mapper before the shuffle.
    """
    rest = [c for c in ticks.columns if c not in TICK_FIELDS and c not in order]
    best = F.min(F.struct(*[F.col(c) for c in order + rest])).alias("_best")
    picked = ticks.groupBy(*TICK_FIELDS).agg(best)
    return picked.select(
        *[F.col(f"_best.{c}").alias(c) for c in order + rest], *TICK_FIELDS
    ).select(*ticks.columns)
