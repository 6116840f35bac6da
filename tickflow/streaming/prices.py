"""Streaming writers into the keyed price table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickflow.functions.text import float_text
from tickflow.operators.decode import with_decoded
from tickflow.schema import MESSAGE_KEY
from tickflow.sinks.keyed_table import PriceTable
from tickflow.sinks.time_log import slot_of
from tickflow.sources.storage import write_missing


def reduced_messages(messages: DataFrame, latest: bool = False) -> DataFrame:
    """One row per symbol with its first (or, with ``latest``, last) ``tick``, and one per ``bad`` message.

    Ticks go by (arrival_ts, topic, partition, offset). Copies of a message change
    nothing here, so none are removed and one pass over the messages is enough.
    """
    decoded = with_decoded(messages.select(*MESSAGE_KEY, "arrival_ts", "value"))
    is_bad = F.col("reason").isNotNull()
    tick = F.when(~is_bad, F.struct("arrival_ts", *MESSAGE_KEY, "price"))
    return decoded.groupBy(
        F.when(~is_bad, F.col("symbol")).alias("symbol"),
        F.when(is_bad, F.struct(*MESSAGE_KEY, "arrival_ts", "value", "reason")).alias("bad"),
    ).agg((F.max if latest else F.min)(tick).alias("tick"))


def write_prices(
    messages: DataFrame, table: PriceTable, writer: str, batch_id: int, quarantine: str, latest: bool = False
) -> None:
    """Write a batch's cells, one per symbol, into ``table``, and bad messages that are not there yet to ``quarantine``.

    The quarantine is stored by hour of arrival, which copies share, so only the hours at hand are read back.
    """
    reduced = reduced_messages(messages, latest).persist()
    try:
        bad = reduced.where("bad IS NOT NULL").select("bad.*")
        bad = bad.withColumn("hour", slot_of(F.col("arrival_ts"), 3600))
        write_missing(bad, quarantine, ["hour", *MESSAGE_KEY], ("hour",))
        cells = reduced.where("bad IS NULL").select(
            F.col("symbol").alias("row_key"),
            float_text(F.col("tick.price")).alias("price"),
            F.col("tick.arrival_ts").alias("cell_ts"),
            F.struct(*[f"tick.{c}" for c in MESSAGE_KEY]).alias("position"),
        )
        (table.upsert if latest else table.insert_if_absent)(cells, writer, batch_id)
    finally:
        reduced.unpersist()


def start_price_writer(
    messages: DataFrame,
    table: PriceTable,
    writer: str,
    checkpoint: str,
    quarantine: str,
    latest: bool = False,
    available_now: bool = False,
    trigger_interval: str = "1 second",
):
    """Start a stream that keeps the first (or, with ``latest``, the last) price per symbol, however late a message comes."""
    writer_stream = messages.writeStream.foreachBatch(
        lambda batch, batch_id: write_prices(batch, table, writer, batch_id, quarantine, latest)
    ).option("checkpointLocation", checkpoint)
    writer_stream = (
        writer_stream.trigger(availableNow=True)
        if available_now
        else writer_stream.trigger(processingTime=trigger_interval)
    )
    return writer_stream.start()
