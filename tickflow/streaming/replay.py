"""Replays of stored topic records through the streaming jobs.

A live feed delivers records through Kafka and a rate-source heartbeat.
Offline, these functions feed the stored topic records into a watched
folder in arrival-time slices (one slice per micro-batch) and write a
one-row-per-second heartbeat next to each slice; the library's streaming
jobs then run on those folder streams unchanged.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tickflow.sources import tables
from tickflow.sources.storage import run_dir
from tickflow.streaming import jobs, price_jumps
from tickflow.streaming.sources import folder_message_stream


def time_slices(df: DataFrame, slices: int, time_col: str = "arrival_ts") -> list[tuple[int, int]]:
    """Split the time span of ``df`` into ``slices`` consecutive [lo, hi) epoch-microsecond ranges."""
    bounds = df.agg(
        F.min(F.unix_micros(time_col)).alias("lo"), F.max(F.unix_micros(time_col)).alias("hi")
    ).first()
    if bounds is None or bounds["lo"] is None:
        return []
    lo, hi = bounds["lo"], bounds["hi"] + 1
    step = max(1, -(-(hi - lo) // slices))
    return [(a, min(a + step, hi)) for a in range(lo, hi, step)]


class Replay:
    """Feeds stored topic records into a watched folder, slice by slice in arrival order.

    With ``late`` the earliest slice comes last.
    """

    def __init__(self, spark: SparkSession, tables_dir: str, workdir: str, slices: int = 4, late: bool = False):
        self.spark = spark
        self.messages = tables.tick_messages(spark, tables_dir)
        self.folder = f"{workdir}/topic"
        self.ranges = time_slices(self.messages, slices)
        if late:
            self.ranges = self.ranges[1:] + self.ranges[:1]
        self.fed = 0

    def feed(self, count: int | None = None) -> list[tuple[int, int]]:
        """Append the next ``count`` slices (all remaining when None); returns their ranges."""
        end = len(self.ranges) if count is None else min(len(self.ranges), self.fed + count)
        fed = self.ranges[self.fed:end]
        micros = F.unix_micros("arrival_ts")
        for lo, hi in fed:
            piece = self.messages.where((micros >= F.lit(lo)) & (micros < F.lit(hi)))
            piece.write.mode("append").parquet(self.folder)
        self.fed = end
        return fed

    def stream(self) -> DataFrame:
        return folder_message_stream(self.spark, self.folder)

    def run(self, start: Callable[..., StreamingQuery], *args: str) -> None:
        """Feed the slices one by one, each to a new query of the job ``start`` on the same folders."""
        while self.feed(1):
            start(self.stream(), *args, available_now=True).awaitTermination()


def heartbeat_rows(spark: SparkSession, lo_us: int, hi_us: int) -> DataFrame:
    """One row per whole second in [lo, hi) microseconds."""
    first = -(-lo_us // 1_000_000)
    last = -(-hi_us // 1_000_000)
    return spark.range(first, last).select(F.timestamp_seconds("id").alias("arrival_ts"))


def stream_running_volume_restart(spark: SparkSession, tables_dir: str, slices: int = 4) -> DataFrame:
    """Total volume per name after slices that come late, with a stop and a restart after each."""
    work = run_dir(spark, "running-volume-stream")
    replay = Replay(spark, tables_dir, work, slices, late=True)
    replay.run(jobs.start_running_volume, f"{work}/totals", f"{work}/checkpoint")
    return jobs.read_running_volume(spark, f"{work}/totals")


def stream_window_volume_by_symbol(spark: SparkSession, tables_dir: str, slices: int = 4) -> DataFrame:
    """Each symbol's thirty-second volume after slices that come late, with a stop after each."""
    work = run_dir(spark, "window-volume-stream")
    replay = Replay(spark, tables_dir, work, slices, late=True)
    replay.run(jobs.start_window_volume, f"{work}/windows", f"{work}/checkpoint")
    return jobs.read_window_volume(spark, f"{work}/windows")


def stream_repeated_record_alerts(spark: SparkSession, tables_dir: str, slices: int = 4) -> DataFrame:
    """Records that repeat within five seconds, after slices that come late, with a stop after each."""
    work = run_dir(spark, "repeated-records-stream")
    replay = Replay(spark, tables_dir, work, slices, late=True)
    replay.run(jobs.start_repeated_record_alerts, f"{work}/alerts", f"{work}/checkpoint")
    return jobs.read_repeated_record_alerts(spark, f"{work}/alerts")


def stream_price_jump_alerts(
    spark: SparkSession, tables_dir: str, slices: int = 4, live_topic: str = "mkt.ticks.v1"
) -> DataFrame:
    """Live ticks whose price jumps by a tenth or more, after slices that come late, with a stop after each."""
    work = run_dir(spark, "price-jumps-stream")
    replay = Replay(spark, tables_dir, work, slices, late=True)
    start = lambda messages, *folders, **how: price_jumps.start_price_jump_alerts(
        messages.where(F.col("topic") == live_topic), *folders, **how
    )
    replay.run(start, f"{work}/alerts", f"{work}/checkpoint")
    return price_jumps.read_price_jump_alerts(spark, f"{work}/alerts")


def stream_count_apple_ticks_watermarked(spark: SparkSession, tables_dir: str, slices: int = 4) -> DataFrame:
    work = run_dir(spark, "apple-count-stream")
    replay = Replay(spark, tables_dir, work, slices)
    replay.feed()
    jobs.start_watermarked_count(
        replay.stream(), f"{work}/windows", f"{work}/checkpoint", available_now=True
    ).awaitTermination()
    return jobs.read_window_counts(spark, f"{work}/windows")


def stream_zero_count_heartbeat(spark: SparkSession, tables_dir: str, slices: int = 4) -> DataFrame:
    work = run_dir(spark, "apple-heartbeat-stream")
    replay = Replay(spark, tables_dir, work, slices)
    pulse_folder = f"{work}/heartbeat"
    for lo, hi in replay.feed():
        heartbeat_rows(spark, lo, hi).write.mode("append").parquet(pulse_folder)
    pulses = spark.readStream.schema("arrival_ts timestamp").parquet(pulse_folder)
    jobs.start_heartbeat_count(
        replay.stream(), pulses, f"{work}/windows", f"{work}/checkpoint", available_now=True
    ).awaitTermination()
    return jobs.read_window_counts(spark, f"{work}/windows")


def stream_window_join_append(spark: SparkSession, tables_dir: str, slices: int = 4) -> DataFrame:
    work = run_dir(spark, "window-join-stream")
    replay = Replay(spark, tables_dir, work, slices)
    replay.feed()
    jobs.start_window_join(
        replay.stream(), f"{work}/pairs", f"{work}/checkpoint", available_now=True
    ).awaitTermination()
    return jobs.read_window_pairs(spark, f"{work}/pairs")
