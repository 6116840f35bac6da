"""Kafka options and record mapping, message publishing, preview ordering and the CLI."""

from __future__ import annotations

import json
import os
from datetime import datetime

from pyspark.sql import functions as F

from conftest import data_dir
from tickflow import cli
from tickflow.plans import offsets
from tickflow.sinks.preview import sort_emission
from tickflow.streaming.sources import from_kafka_records, kafka_options


def test_kafka_options_subscribe_each_topic_once():
    opts = kafka_options("b:9092", " a,b , a,,c ")
    assert opts["subscribe"] == "a,b,c"
    assert opts["startingOffsets"] == "latest"
    assert opts["kafka.bootstrap.servers"] == "b:9092"


def test_kafka_options_from_committed_offsets(spark):
    starts = offsets.kafka_starting_offsets(spark, data_dir("sf0.01"), "quote-relay", "mkt.ticks.v1")
    opts = kafka_options("b:9092", "mkt.ticks.v1", starting_offsets=starts, max_offsets_per_trigger=1000)
    parsed = json.loads(opts["startingOffsets"])
    assert set(parsed) == {"mkt.ticks.v1"}
    assert all(isinstance(v, int) for v in parsed["mkt.ticks.v1"].values())
    landed = spark.read.parquet(f"{data_dir('sf0.01')}/tick_messages.parquet").where("topic = 'mkt.ticks.v1'")
    assert {str(r.partition) for r in landed.select("partition").distinct().collect()} <= set(parsed["mkt.ticks.v1"])
    assert opts["maxOffsetsPerTrigger"] == "1000"


def test_kafka_records_map_to_topic_record_columns(spark):
    # Made-up Kafka rows in the source's own schema.
    rows = [(b"APPL", b'{"symbol":"APPL"}', "t", 3, 41, datetime(2025, 3, 4, 14, 30), 0, [("retry", b"1")])]
    kafka = spark.createDataFrame(
        rows,
        "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp, "
        "timestampType int, headers array<struct<key:string,value:binary>>",
    )
    mapped = from_kafka_records(kafka).first()
    assert mapped.msg_key == "APPL" and mapped.value == '{"symbol":"APPL"}'
    assert (mapped.topic, mapped.partition, mapped.offset) == ("t", 3, 41)
    assert mapped.headers[0].key == "retry" and mapped.headers[0].value == "1"


def test_sort_emission_breaks_ties_by_key(spark):
    df = spark.createDataFrame([("b", 5), ("a", 5), ("c", 9)], "name string, total bigint")
    assert [r.name for r in sort_emission(df, "total", ["name"]).collect()] == ["c", "a", "b"]


def test_cli_writes_a_job_result(spark, tmp_path):
    out = os.path.join(str(tmp_path), "out")
    cli.main(["tumbling_minute_volume", data_dir("sf0.001"), out])
    assert spark.read.parquet(out).where(F.col("tick_count") <= 0).count() == 0
    assert spark.read.parquet(out).count() > 0
