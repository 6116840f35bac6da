"""Streaming window and running-total jobs over a message stream.

Every ``start_*`` function takes a streaming DataFrame of topic records
(from ``kafka_message_stream`` or ``folder_message_stream``), starts one
query that keeps its state and read positions in ``checkpoint``, and writes
each micro-batch once under ``<out>/batch_id=<n>``: a batch replayed after
a crash finds its rows written and adds nothing. The matching ``read_*``
function turns the written batches into the job's current result.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickflow.functions.time import epoch_second
from tickflow.operators.decode import compact, with_decoded
from tickflow.operators.joins import window_sum_join
from tickflow.operators.positions import position_ranges, unread_messages
from tickflow.operators.ranking import top_k_per_group
from tickflow.operators.windows import second_panes, sliding_counts, sums_between_changes
from tickflow.schema import DECODED_COLUMNS, MESSAGE_KEY, TICK_FIELDS
from tickflow.sinks.preview import preview, ranked_head
from tickflow.sinks.time_log import TimeLog, slot_of
from tickflow.streaming.relay import dedupe_copies, write_batch

# -- building blocks ---------------------------------------------------------


def decoded_stream(
    messages: DataFrame, max_copy_delay: str | None = "1 hour", watermark: str | None = None
) -> DataFrame:
    """Good ticks of a message stream, landing copies removed (columns of a decoded tick).

    With ``max_copy_delay`` None (a Kafka source) no copies are removed and
    ``watermark``, when given, bounds lateness for the windows downstream.
    """
    if max_copy_delay is None and watermark is not None:
        messages = messages.withWatermark("arrival_ts", watermark)
    decoded = with_decoded(dedupe_copies(messages, max_copy_delay))
    return decoded.where(F.col("reason").isNull()).select(*DECODED_COLUMNS)


def running_totals_stream(ticks: DataFrame) -> DataFrame:
    """Total volume per name since the stream started (emit in complete or update mode)."""
    return ticks.groupBy("name").agg(F.sum("volume").cast("long").alias("total_volume"))


def running_message_count_stream(messages: DataFrame) -> DataFrame:
    """Raw messages received since the stream started, bad ones included (complete mode).

    Nothing is decoded; landing copies should be removed first with
    ``dedupe_copies`` when the source can repeat records.
    """
    return messages.groupBy().agg(F.count(F.lit(1)).alias("message_count"))


def windowed_name_count_stream(ticks: DataFrame, length: int = 5, slide: int = 1) -> DataFrame:
    """Per sliding arrival window, how many ticks have ``is_match`` set.

    Counting with ``count_if`` instead of filtering first keeps every tick
    in the aggregation, so ticks of other names still advance the
    watermark and close windows.
    """
    return ticks.groupBy(
        F.window("arrival_ts", f"{length} seconds", f"{slide} seconds").alias("window")
    ).agg(F.count_if(F.col("is_match")).cast("long").alias("tick_count"))


def live_heartbeat(spark: SparkSession) -> DataFrame:
    """A processing-time heartbeat for live feeds: one row per second from the rate source."""
    return spark.readStream.format("rate").option("rowsPerSecond", 1).load().select(
        F.col("timestamp").alias("arrival_ts")
    )


def batch_writer(folder: str, shape: Callable[[DataFrame], DataFrame] | None = None):
    """foreachBatch handler writing each (optionally reshaped) batch to ``folder/batch_id=<n>``."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        write_batch(shape(batch) if shape else batch, folder, batch_id)

    return handle


def state_before(spark: SparkSession, folder: str, batch_id: int) -> DataFrame | None:
    """What the batch before ``batch_id`` left in ``folder``; None for the first."""
    return spark.read.parquet(f"{folder}/batch_id={batch_id - 1}") if batch_id else None


def new_tick_batches(folder: str, report: Callable[[DataFrame, int], None], copies: bool):
    """foreachBatch handler calling ``report`` with the good ticks of messages that no earlier batch had.

    With ``copies`` the positions of all messages are kept under
    ``folder/positions`` as ranges of offsets, so a message counts once however late
    it or its copy arrives, and a batch reads a few ranges per partition. Bad
    messages go to ``folder/quarantine``.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        positions = f"{folder}/positions"
        judged = compact(with_decoded(batch.select(*MESSAGE_KEY, "arrival_ts", "value")))
        if copies:
            read = state_before(batch.sparkSession, positions, batch_id)
            judged = unread_messages(judged, read)
        judged.persist()
        try:
            bad = judged.where("reason IS NOT NULL").select(*MESSAGE_KEY, "arrival_ts", "value", "reason")
            write_batch(bad, f"{folder}/quarantine", batch_id, list(MESSAGE_KEY))
            report(judged.where("reason IS NULL").select(*DECODED_COLUMNS), batch_id)
            if copies:
                write_batch(position_ranges(judged, read), positions, batch_id)
        finally:
            judged.unpersist()

    return handle


def start_query(
    df: DataFrame,
    handler,
    checkpoint: str,
    mode: str,
    available_now: bool = False,
    trigger_interval: str = "1 second",
):
    """Start a foreachBatch query; ``available_now`` processes what is there and stops."""
    writer = (
        df.writeStream.outputMode(mode)
        .foreachBatch(handler)
        .option("checkpointLocation", checkpoint)
    )
    writer = (
        writer.trigger(availableNow=True)
        if available_now
        else writer.trigger(processingTime=trigger_interval)
    )
    return writer.start()


def run_available(df: DataFrame, handler, checkpoint: str, mode: str) -> None:
    """Process everything available now through ``handler`` and wait until done."""
    start_query(df, handler, checkpoint, mode, available_now=True).awaitTermination()


def latest_batch(spark: SparkSession, folder: str) -> DataFrame:
    """The rows written by the highest batch id under ``folder``."""
    written = spark.read.parquet(folder)
    last = written.agg(F.max("batch_id").alias("b")).first()["b"]
    return written.where(F.col("batch_id") == F.lit(last)).drop("batch_id")


def _window_counts(batch: DataFrame) -> DataFrame:
    return batch.select(F.col("window.end").alias("window_end"), "tick_count")


# -- jobs ----------------------------------------------------------------------


def _ticks(messages: DataFrame, copies: bool, delay: str) -> DataFrame:
    """Decoded ticks; with ``copies`` landing copies are removed within ``delay``,
    otherwise (a Kafka source) no de-duplication state is kept and ``delay``
    only bounds lateness."""
    if copies:
        return decoded_stream(messages, delay)
    return decoded_stream(messages, None, watermark=delay)


def start_running_volume(
    messages: DataFrame, out: str, checkpoint: str, copies: bool = True, show: bool = False, **trigger
):
    """Running volume per name since the start; every batch writes all totals and the ten largest.

    A new query on the same checkpoint resumes with the totals and read positions.
    No message is dropped for lateness. ``copies`` removes landing copies
    (folder sources); pass False for Kafka. ``show`` also prints the ten.
    """

    def report(ticks: DataFrame, batch_id: int) -> None:
        before = state_before(ticks.sparkSession, f"{out}/totals", batch_id)
        added = running_totals_stream(ticks)
        totals = added if before is None else added.unionByName(before)
        totals = totals.groupBy("name").agg(F.sum("total_volume").alias("total_volume"))
        write_batch(totals, f"{out}/totals", batch_id, ["name"])
        written = ticks.sparkSession.read.parquet(f"{out}/totals/batch_id={batch_id}")
        report_top(written, "total_volume", ["name"], f"{out}/top", batch_id, show)

    return start_query(messages, new_tick_batches(out, report, copies), checkpoint, "append", **trigger)


def report_top(rows: DataFrame, total: str, ties: list[str], folder: str, batch_id: int, show: bool, count: int = 10) -> None:
    """Write the ``count`` rows with the largest ``total`` of a batch, ranked, and print them if asked."""
    top = ranked_head(rows, total, ties, count)
    write_batch(top, folder, batch_id)
    if show:
        preview(top, count)


def read_running_volume(spark: SparkSession, out: str) -> DataFrame:
    """The totals after the last batch: name, total_volume."""
    return latest_batch(spark, f"{out}/totals")


def start_running_message_count(messages: DataFrame, out: str, checkpoint: str, **trigger):
    """Raw messages received since the stream started, bad ones included, written after every batch.

    Nothing is decoded, and every record counts, so pass a stream without
    landing copies (or remove them first with ``dedupe_copies``). Each batch
    writes the running count (complete mode); the last batch holds the
    current count.
    """
    counts = running_message_count_stream(messages)
    return start_query(counts, batch_writer(out), checkpoint, "complete", **trigger)


def read_running_message_count(spark: SparkSession, out: str) -> DataFrame:
    """The count written by the last batch: message_count."""
    return latest_batch(spark, out).select("message_count")


def _volume_log(out: str) -> TimeLog:
    return TimeLog(f"{out}/added", ["symbol", "_sec"], {"volume_30s": "sum"}, F.floor(F.col("_sec") / F.lit(60)))


def start_window_volume(
    messages: DataFrame, out: str, checkpoint: str, copies: bool = True, **trigger
):
    """Each symbol's thirty-second sliding volume; every batch writes the windows it changes, as they are then.

    Messages count in their windows however late they arrive. What is kept is a
    sum per symbol and second; a batch reads back only the minutes that it touches.
    """
    log = _volume_log(out)

    def report(ticks: DataFrame, batch_id: int) -> None:
        near = log.touched(second_panes(ticks, ["symbol"], "arrival_ts", {"volume_30s": F.col("volume")}), batch_id, around=1)
        if near is not None:
            # A second that several batches add to has a row for each.
            panes = near.groupBy(*log.keys, "batch_id").agg(F.max("volume_30s").alias("volume_30s"))
            changed = sums_between_changes(panes, "symbol", "volume_30s", 30, F.col("batch_id") == batch_id)
            write_batch(changed, f"{out}/results", batch_id, ["symbol", "window_end"])

    return start_query(messages, new_tick_batches(out, report, copies), checkpoint, "append", **trigger)


def read_window_volume(spark: SparkSession, out: str) -> DataFrame:
    """Per symbol and window end, the sum after the last batch, from the seconds that the stream keeps."""
    return sums_between_changes(_volume_log(out).read(spark), "symbol", "volume_30s", 30)


def start_repeated_record_alerts(
    messages: DataFrame, out: str, checkpoint: str, length: int = 5, slide: int = 3, copies: bool = True, **trigger
):
    """Tick records that repeat within ``length`` seconds; every batch writes new and changed alerts.

    Ticks are kept by the time they arrived, so it does not matter which batch
    brings which copy of a record, or how late. Most records come once. Only
    those that a batch brings again within ``length`` seconds are counted by window.
    """
    second = epoch_second(F.col("arrival_ts"))
    seen = TimeLog(f"{out}/seen", [*MESSAGE_KEY, "arrival_ts", *TICK_FIELDS], {}, slot_of(F.col("arrival_ts"), max(300, length)))
    values = {"first_window_end": "min", "peak_count": "max"}
    alerts = TimeLog(f"{out}/alerts", list(TICK_FIELDS), values, slot_of(F.col("last_trade_time"), 3600))
    # A tick is also laid beside those of the next minute if a window can hold both.
    minutes = F.sequence(F.floor(second / F.lit(60)), F.floor((second + F.lit(length - 1)) / F.lit(60)))
    alike = Window.partitionBy("_record", "_minute")

    def report(ticks: DataFrame, batch_id: int) -> None:
        near = seen.touched(ticks, batch_id, around=1)
        if near is None:
            return
        placed = near.select("*", F.xxhash64(*TICK_FIELDS).alias("_record"), F.explode(minutes).alias("_minute"))
        again = placed.select(
            "*", F.count(F.lit(1)).over(alike).alias("_ticks"), F.max("batch_id").over(alike).alias("_newest")
        ).where((F.col("_ticks") > 1) & (F.col("_newest") == batch_id))
        counts = sliding_counts(again.select(*seen.keys).distinct(), list(TICK_FIELDS), "arrival_ts", length, slide, "record_count")
        repeated = counts.where("record_count > 1").groupBy(*TICK_FIELDS).agg(
            F.min("window_end").alias("first_window_end"), F.max("record_count").alias("peak_count")
        )
        before, now = alerts.add(repeated, batch_id)
        changed = now.exceptAll(before) if before is not now else now
        write_batch(changed, f"{out}/results", batch_id, list(TICK_FIELDS))

    return start_query(messages, new_tick_batches(out, report, copies), checkpoint, "append", **trigger)


def read_repeated_record_alerts(spark: SparkSession, out: str) -> DataFrame:
    """Every alert as last written: the tick fields, first_window_end, peak_count."""
    written = spark.read.parquet(f"{out}/results")
    return written.groupBy(*TICK_FIELDS).agg(
        F.min("first_window_end").alias("first_window_end"), F.max("peak_count").alias("peak_count")
    )


def start_watermarked_count(
    messages: DataFrame,
    out: str,
    checkpoint: str,
    name: str = "Apple",
    lateness: str = "30 seconds",
    copies: bool = True,
    **trigger,
):
    """``name`` ticks per five-second sliding window, each window emitted once when it closes.

    Ticks later than ``lateness`` behind the newest arrival are dropped;
    windows newer than the current watermark stay open.
    """
    ticks = _ticks(messages, copies, lateness).withColumn("is_match", F.col("name") == F.lit(name))
    counts = windowed_name_count_stream(ticks)
    return start_query(counts, batch_writer(out, _window_counts), checkpoint, "append", **trigger)


def start_heartbeat_count(
    messages: DataFrame,
    heartbeat: DataFrame,
    out: str,
    checkpoint: str,
    name: str = "Apple",
    lateness: str = "30 seconds",
    copies: bool = True,
    **trigger,
):
    """A count for every one-second slide of the ``name`` window, zero when no tick arrived.

    ``heartbeat`` is a stream with one ``arrival_ts`` row per second (on a
    live feed, ``live_heartbeat``): unioned with the ticks, it puts a row in
    every window, so idle windows are emitted with a zero count.
    """
    ticks = _ticks(messages, copies, lateness).select(
        "arrival_ts", (F.col("name") == F.lit(name)).alias("is_match")
    )
    pulses = heartbeat.withWatermark("arrival_ts", lateness).select(
        "arrival_ts", F.lit(False).alias("is_match")
    )
    counts = windowed_name_count_stream(ticks.unionByName(pulses))
    return start_query(counts, batch_writer(out, _window_counts), checkpoint, "append", **trigger)


def read_window_counts(spark: SparkSession, out: str) -> DataFrame:
    """Emitted windows: window_end, tick_count."""
    return spark.read.parquet(out).select("window_end", "tick_count")


def start_window_join(
    messages: DataFrame,
    out: str,
    checkpoint: str,
    k: int = 10,
    lateness: str = "1 minute",
    copies: bool = True,
    **trigger,
):
    """Each tick of the last five seconds joined to its symbol's thirty-second volume, ranked per batch.

    A window closes, and its ``k`` first pairs are written, once the newest
    arrival is ``lateness`` past its end. Until then late ticks count in it. Between
    batches only ticks that open windows can need are kept, a row each, whatever
    the number of windows that hold them.
    """
    keep = [*MESSAGE_KEY, "arrival_ts", "symbol", "name", "volume"]
    closed_to = F.floor(F.unix_micros(F.max("arrival_ts") - F.expr(f"INTERVAL {lateness}")) / F.lit(1_000_000))
    order = [F.col("volume_30s").desc(), *[F.col(c).asc() for c in ("symbol", *MESSAGE_KEY)]]

    def report(ticks: DataFrame, batch_id: int) -> None:
        before = state_before(ticks.sparkSession, f"{out}/open", batch_id)
        known = ticks.select(*keep) if before is None else before.unionByName(ticks.select(*keep))
        # The newest tick is always kept, so it also tells what was closed before.
        start = before and before.agg(closed_to).first()[0]
        end = known.agg(closed_to).first()[0]
        if end is not None:
            second = epoch_second(F.col("arrival_ts"))
            window = F.unix_seconds("window_end")
            pairs = window_sum_join(known.where(second < end), [*MESSAGE_KEY, "name"], short=5, long=30)
            closed = pairs.where((window <= end) & (F.lit(start is None) | (window > F.lit(start))))
            write_batch(top_k_per_group(closed, ["window_end"], order, k), f"{out}/results", batch_id, ["window_end", "rank"])
            known = known.where(second > end - 30)
        write_batch(known, f"{out}/open", batch_id, list(MESSAGE_KEY))

    return start_query(messages, new_tick_batches(out, report, copies), checkpoint, "append", **trigger)


def read_window_pairs(spark: SparkSession, out: str) -> DataFrame:
    """Emitted ranked pairs: window_end, rank, symbol, name, volume_30s, topic, partition, offset."""
    return spark.read.parquet(f"{out}/results").select(
        "window_end", "rank", "symbol", "name", "volume_30s", *MESSAGE_KEY
    )
