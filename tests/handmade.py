"""Eight hand-made ticks written as a small table set, with results worked out by hand.

All rows here are made up for the tests. Times are seconds after T0
(2024-01-01 00:00:00 UTC); each tick is also published as a raw topic
record at offset = seq.
"""

from __future__ import annotations

import json
import os
from datetime import datetime, timedelta, timezone

T0 = datetime(2024, 1, 1, tzinfo=timezone.utc)

# seq, arrival (s after T0), symbol, name, price, volume, last trade (s after T0)
TICKS = [
    (0, 0.5, "APPL", "Apple", 100.5, 10, 0),
    (1, 1.5, "GOOG", "Google", 200.0, 20, 1),
    (2, 2.0, "APPL", "Apple", 100.5, 10, 0),
    (3, 3.0, "APPL", "Apple", 7.05, 5, 3),
    (4, 4.5, "MSFT", "Microsoft", 0.1, 25, 4),
    (5, 12.5, "APPL", "Apple", 101.25, 100, 12),
    (6, 31.5, "APPL", "Apple", 999.99, 1, 1),
    (7, 31.7, "GOOG", "apple", 50.0, 7, 31),
]


def at(seconds: float) -> datetime:
    return T0 + timedelta(seconds=seconds)


def message_text(symbol, name, price, volume, trade_seconds) -> str:
    return json.dumps(
        {
            "symbol": symbol,
            "name": name,
            "currency": "USD",
            "stockExchange": "NASDAQ",
            "price": price,
            "volume": volume,
            "last_trade_time": at(trade_seconds).strftime("%Y-%m-%d %H:%M:%S"),
        }
    )


def write_tables(spark, folder: str, extra_messages=()) -> str:
    """Write tick_messages, tick_files, listings, price_cells and group_offsets under ``folder``."""
    messages = [
        ("t", 0, seq, at(arr), None, message_text(sym, name, price, vol, trade), None)
        for seq, arr, sym, name, price, vol, trade in TICKS
    ]
    messages += list(extra_messages)
    spark.createDataFrame(
        messages,
        "topic string, partition int, offset bigint, arrival_ts timestamp, msg_key string, "
        "value string, headers array<struct<key:string,value:string>>",
    ).coalesce(1).write.parquet(os.path.join(folder, "tick_messages.parquet"))
    files = [
        (seq, at(arr), sym, name, "USD", "NASDAQ", price, vol, at(trade), "f")
        for seq, arr, sym, name, price, vol, trade in TICKS
    ]
    spark.createDataFrame(
        files,
        "seq bigint, arrival_ts timestamp, symbol string, name string, currency string, "
        "stockExchange string, price float, volume bigint, last_trade_time timestamp, source_file string",
    ).coalesce(1).write.parquet(os.path.join(folder, "tick_files.parquet"))
    spark.createDataFrame(
        [("APPL", "Apple"), ("GOOG", "Google"), ("MSFT", "Microsoft")], "symbol string, name string"
    ).selectExpr(
        "symbol", "name", "'USD' AS currency", "'NASDAQ' AS stockExchange",
        "CAST(NULL AS STRING) AS sector", "DATE'2000-01-01' AS listed_on",
    ).coalesce(1).write.parquet(os.path.join(folder, "listings.parquet"))
    spark.createDataFrame([], "row_key string, price string, cell_ts timestamp").write.parquet(
        os.path.join(folder, "price_cells.parquet")
    )
    spark.createDataFrame(
        [],
        "group_id string, topic string, partition int, committed_offset bigint, "
        "metadata string, committed_at timestamp",
    ).write.parquet(os.path.join(folder, "group_offsets.parquet"))
    return folder
