"""Restartable stream-to-sink jobs that write each micro-batch once.

Each batch is written under ``batch_id=<n>`` from ``foreachBatch``. If the
job stops before the checkpoint commits a batch, the restarted job replays the
same batch id and adds the rows that are not written yet, so nothing is lost,
nothing is doubled, and no file is ever removed.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickflow.functions.text import quote_text
from tickflow.operators.decode import with_decoded
from tickflow.schema import MESSAGE_KEY
from tickflow.sinks.messages import KafkaTopic, publish
from tickflow.sources.storage import write_missing


def dedupe_copies(messages: DataFrame, max_copy_delay: str | None) -> DataFrame:
    """Drop landing copies of a record from a stream.

    Copies share every column, arrival time included, so state for a record
    is kept until the watermark passes its arrival time plus
    ``max_copy_delay``; records older than the watermark count as late.
    A Kafka source delivers each offset once to a checkpointed query, so
    pass None there: no de-duplication state is kept at all.
    """
    if max_copy_delay is None:
        return messages
    return messages.withWatermark("arrival_ts", max_copy_delay).dropDuplicatesWithinWatermark(
        list(MESSAGE_KEY)
    )


def write_batch(df: DataFrame, folder: str, batch_id: int, keys: list[str] | None = None) -> None:
    """Write what ``folder/batch_id=<n>`` lacks of one micro-batch; ``keys`` tell its rows apart."""
    write_missing(df, f"{folder}/batch_id={batch_id}", keys)


def relay_batches(
    target: str | KafkaTopic, quarantine: str
) -> Callable[[DataFrame, int], None]:
    """foreachBatch handler: decoded quotes to ``target``, bad messages to ``quarantine``."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        decoded = with_decoded(batch).persist()
        try:
            good = decoded.where(F.col("reason").isNull()).select(
                *MESSAGE_KEY,
                F.lit(None).cast("string").alias("msg_key"),
                quote_text(F.col("symbol"), F.col("price")).alias("value"),
            )
            bad = decoded.where(F.col("reason").isNotNull()).select(
                *MESSAGE_KEY, "arrival_ts", "value", "reason"
            )
            if isinstance(target, KafkaTopic):
                publish(good.select("msg_key", "value"), target)
            else:
                write_batch(good, target, batch_id, list(MESSAGE_KEY))
            write_batch(bad, quarantine, batch_id, list(MESSAGE_KEY))
        finally:
            decoded.unpersist()

    return handle


def start_relay(
    messages: DataFrame,
    target: str | KafkaTopic,
    quarantine: str,
    checkpoint: str,
    max_copy_delay: str | None = "1 hour",
    available_now: bool = False,
    trigger_interval: str = "1 second",
):
    """Start the quote relay: decode messages, publish ``symbol:price`` for every good tick."""
    unique = dedupe_copies(messages, max_copy_delay)
    writer = (
        unique.writeStream.foreachBatch(relay_batches(target, quarantine))
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime=trigger_interval
    )
    return writer.start()
