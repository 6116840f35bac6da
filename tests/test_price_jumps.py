"""Price jump alerts after every batch, late ticks included, equal a plain computation. All ticks are made up."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from handmade import at, message_text
from tickflow.streaming.price_jumps import is_jump, read_price_jump_alerts, start_price_jump_alerts
from tickflow.streaming.sources import folder_message_stream

SCHEMA = (
    "topic string, partition int, offset bigint, arrival_ts timestamp, msg_key string, value string, "
    "headers array<struct<key:string,value:string>>"
)


def plain(ticks):
    """(partition, offset) -> (price, old price) of every tick that jumps."""
    last, found = {}, {}
    for symbol, seconds, partition, offset, price in sorted(ticks):
        old = last.get(symbol)
        if old is not None and price != old and 10 * abs(price - old) >= abs(old):
            found[partition, offset] = price, old
        last[symbol] = price
    return found


def test_alerts_after_every_batch(spark, tmp_path):
    rng = random.Random(6)
    # Few ticks over three hours, so that late ones open slots of their own between others.
    ticks = [(rng.choice("AB"), rng.randrange(0, 10_800, 50), n % 2, n, float(rng.choice([0, 100, 105, 110, 200]))) for n in range(60)]
    rng.shuffle(ticks)
    topic, out = f"{tmp_path}/topic", f"{tmp_path}/out"
    standing = {}
    for batch, end in enumerate((25, 45, 60)):
        rows = [
            ("t", p, n, at(seconds), None, message_text(symbol, symbol, price, 1, 0), None)
            for symbol, seconds, p, n, price in ticks[max(0, end - 25) : end]
        ]
        spark.createDataFrame(rows + rows[:3], SCHEMA).write.mode("append").parquet(topic)
        start_price_jump_alerts(folder_message_stream(spark, topic), out, f"{tmp_path}/checkpoint", available_now=True).awaitTermination()
        for alert in spark.read.parquet(f"{out}/results").where(F.col("batch_id") == batch).collect():
            place = alert.partition, alert.offset
            assert (alert.status == "new") == (place not in standing)
            standing.pop(place, None)
            if alert.status != "withdrawn":
                standing[place] = alert.price, alert.old_price
        assert standing == plain(ticks[:end])
    read = read_price_jump_alerts(spark, out).collect()
    assert {(r.partition, r.offset): (r.price, r.old_price) for r in read} == standing
    assert all((r.change is None) == (r.old_price == 0) for r in read)


def test_threshold_is_exact(spark):
    rows = spark.createDataFrame([(110.0, 100.0), (90.0, 100.0), (109.99, 100.0), (5.0, 0.0), (0.0, 0.0), (3.3, 3.0)], "new float, old float")
    found = [r[0] for r in rows.select(is_jump(F.col("new"), F.col("old"), 0.1)).collect()]
    assert found[:5] == [True, True, False, True, False]
