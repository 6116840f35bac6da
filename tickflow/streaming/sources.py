"""Message streams from Kafka or from folders of landed topic records.

Both give the columns of a landed topic record (topic, partition, offset,
arrival_ts, msg_key, value, headers), so every job runs unchanged on
either source. Kafka needs the spark-sql-kafka package on the classpath.
"""

from __future__ import annotations

import json
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickflow.schema import MESSAGE_SCHEMA


def kafka_options(
    bootstrap_servers: str,
    topics: str,
    starting_offsets: str | Mapping[str, Mapping[str, int]] = "latest",
    max_offsets_per_trigger: int | None = None,
) -> dict[str, str]:
    """Options for Spark's Kafka source subscribed to a comma-separated topic list.

    Repeated topic names count once. ``starting_offsets`` is ``latest``,
    ``earliest`` or a mapping topic -> partition -> offset, where -1 means
    the partition's end and -2 its start.
    """
    names = []
    for name in (t.strip() for t in topics.split(",")):
        if name and name not in names:
            names.append(name)
    if not names:
        raise ValueError("no topic to subscribe to")
    opts = {
        "kafka.bootstrap.servers": bootstrap_servers,
        "subscribe": ",".join(names),
        "includeHeaders": "true",
        "failOnDataLoss": "true",
    }
    if isinstance(starting_offsets, str):
        opts["startingOffsets"] = starting_offsets
    else:
        opts["startingOffsets"] = json.dumps(
            {t: {str(p): int(o) for p, o in parts.items()} for t, parts in starting_offsets.items()},
            sort_keys=True,
        )
    if max_offsets_per_trigger is not None:
        opts["maxOffsetsPerTrigger"] = str(max_offsets_per_trigger)
    return opts


def from_kafka_records(records: DataFrame) -> DataFrame:
    """Map Kafka source rows to the landed topic-record columns."""
    return records.select(
        "topic",
        F.col("partition").cast("int").alias("partition"),
        F.col("offset").cast("long").alias("offset"),
        F.col("timestamp").alias("arrival_ts"),
        F.col("key").cast("string").alias("msg_key"),
        F.col("value").cast("string").alias("value"),
        F.transform(
            "headers",
            lambda h: F.struct(h["key"].alias("key"), h["value"].cast("string").alias("value")),
        ).alias("headers"),
    )


def kafka_message_stream(spark: SparkSession, **options) -> DataFrame:
    """Streaming topic records from Kafka; see ``kafka_options`` for the arguments."""
    return from_kafka_records(spark.readStream.format("kafka").options(**kafka_options(**options)).load())


def folder_message_stream(
    spark: SparkSession, path: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Streaming topic records from a folder of Parquet files, one or more files per batch."""
    reader = spark.readStream.schema(MESSAGE_SCHEMA)
    if max_files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)
