"""Trades told apart by their seven fields: their history, and bars restated after a backfill."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickflow.functions.time import epoch_second, minute_start, second_start
from tickflow.operators.decode import compact, good_ticks, with_decoded
from tickflow.operators.positions import position_ranges, unread_messages
from tickflow.operators.sizing import broadcast_if_small
from tickflow.schema import MESSAGE_KEY, TICK_FIELDS
from tickflow.sinks.run_log import RunLog
from tickflow.sinks.time_log import TimeLog
from tickflow.sources import tables
from tickflow.sources.storage import cut_lineage, run_dir, stored, write_missing

# Names landed ticks among message positions; no partition of a topic is negative.
_LANDED = ("tick_files", -1)


def _trade_date() -> Column:
    return F.date_from_unix_date(F.floor(epoch_second(F.col("last_trade_time")) / F.lit(86_400)).cast("int"))


def _history(folder: str) -> TimeLog:
    values = {"first_arrival_ts": "min", "message_count": "sum", "file_count": "sum"}
    return TimeLog(f"{folder}/history", list(TICK_FIELDS), values, _trade_date(), "trade_date")


def merge_trades(messages: DataFrame, landed: DataFrame, folder: str) -> None:
    """Add to the history in ``folder`` what it does not have of raw messages and landed ticks.

    Every merge leaves the positions it has read as ranges, so only new rows are
    decoded and counted, and no trade written before is read. A merge that stopped part-way is repeated.
    """
    spark = messages.sparkSession
    log = RunLog(spark, f"{folder}/runs")
    run, read = log.next_run(), stored(spark, f"{folder}/positions")
    if read is not None:
        read = read.where(F.col("run") < run).drop("run")
    topic, partition = _LANDED
    files = landed.select(
        F.lit(topic).alias("topic"), F.lit(partition).alias("partition"), F.col("seq").alias("offset"), "arrival_ts", *TICK_FIELDS
    )
    new_files = unread_messages(files, read).persist()
    judged = compact(with_decoded(unread_messages(messages.select(*MESSAGE_KEY, "arrival_ts", "value"), read))).persist()
    try:
        if judged.isEmpty() and new_files.isEmpty():
            return
        bad = judged.where("reason IS NOT NULL").select(*MESSAGE_KEY, "arrival_ts", "value", "reason")
        write_missing(bad, f"{folder}/quarantine/run={run}", list(MESSAGE_KEY))
        zero, one = F.lit(0).cast("long"), F.lit(1).cast("long")
        told = judged.where("reason IS NULL").select(*TICK_FIELDS, "arrival_ts", one.alias("in_messages"), zero.alias("in_files"))
        filed = new_files.dropna(subset=list(TICK_FIELDS)).withColumn("last_trade_time", second_start(F.col("last_trade_time")))
        filed = filed.select(*TICK_FIELDS, "arrival_ts", zero.alias("in_messages"), one.alias("in_files"))
        records = told.unionByName(filed).groupBy(*TICK_FIELDS).agg(
            F.min("arrival_ts").alias("first_arrival_ts"), F.sum("in_messages").alias("message_count"), F.sum("in_files").alias("file_count")
        )
        _history(folder).append(records, run)
        positions = f"{folder}/positions/run={run}"
        write_missing(position_ranges(judged.select(*MESSAGE_KEY).unionByName(new_files.select(*MESSAGE_KEY))), positions)
        log.finish(run, spark.read.parquet(positions).agg(F.count("*").alias("range_count")))
    finally:
        judged.unpersist()
        new_files.unpersist()


def read_trade_history(spark: SparkSession, folder: str, dates: list | None = None) -> DataFrame:
    """One row per record in the history, or of some trade dates, which are then all that is read."""
    return _history(folder).read(spark, dates).select(
        *TICK_FIELDS, _trade_date().alias("trade_date"), "first_arrival_ts", "message_count", "file_count"
    )


def build_trade_history(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Merge live, backfilled and landed ticks into one history without repeats, stored by trade date.

    A record is the seven tick fields, compared exactly. Returns them with
    trade_date, first_arrival_ts and how many messages (message_count) and
    landed ticks (file_count) hold the record. Merging into the same
    ``output_dir`` again adds only what is new. Bad messages are set aside there.
    """
    output_dir = output_dir or run_dir(spark, "trade-history")
    merge_trades(tables.tick_messages(spark, tables_dir), tables.tick_files(spark, tables_dir), output_dir)
    return read_trade_history(spark, output_dir)


def restate_bars_after_backfill(
    spark: SparkSession, tables_dir: str, live_topic: str = "mkt.ticks.v1", backfill_topic: str = "mkt.ticks.backfill"
) -> DataFrame:
    """Minute bars of trade time that a backfill changes, next to what live messages alone gave.

    Only minutes that the backfill touches are computed. Ticks that agree in all
    seven fields are one trade, so a backfilled copy of a live trade changes
    nothing. Open and close go by trade time, then by a trade's first message.
    Returns symbol, minute_start, open, high, low, close and volume, and the
    same with the prefix ``old_``, null where the minute had no live trade.
    """
    messages = tables.tick_messages(spark, tables_dir).where(F.col("topic").isin(live_topic, backfill_topic))
    # Copies of a message cannot change a trade's first message, so they need not be removed.
    ticks = good_ticks(messages, dedupe=False).withColumn("minute_start", minute_start(F.col("last_trade_time")))
    bar = ["symbol", "minute_start"]
    touched = cut_lineage(ticks.where(F.col("topic") == backfill_topic).select(*bar).distinct())
    near = ticks.join(broadcast_if_small(touched), bar, "left_semi")
    message = F.struct("arrival_ts", *MESSAGE_KEY)
    trades = near.groupBy(*TICK_FIELDS, "minute_start").agg(
        F.min(message).alias("first"), F.min(F.when(F.col("topic") == live_topic, message)).alias("live_first")
    )

    def figures(prefix: str, first: str) -> list[Column]:
        known = F.col(first).isNotNull()
        order = F.when(known, F.struct("last_trade_time", first))
        return [
            F.min_by("price", order).alias(f"{prefix}open"), F.max(F.when(known, F.col("price"))).alias(f"{prefix}high"),
            F.min(F.when(known, F.col("price"))).alias(f"{prefix}low"), F.max_by("price", order).alias(f"{prefix}close"),
            F.sum(F.when(known, F.col("volume"))).alias(f"{prefix}volume"),
        ]

    bars = trades.groupBy(*bar).agg(
        F.count_if(F.col("live_first").isNull()).alias("_added"), *figures("", "first"), *figures("old_", "live_first")
    )
    return bars.where("_added > 0").drop("_added")
