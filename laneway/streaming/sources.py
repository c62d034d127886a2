"""Stream sources: a Kafka topic, a TCP socket, or a folder of message-log files.

All message-log streams carry the columns topic, kafka_partition, msg_offset, msg_ts and value.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from laneway.schemas import MESSAGE_LOG


def offsets_by_partition(starts: DataFrame) -> dict[str, dict[int, int]]:
    """Start offsets (topic, kafka_partition, start_offset), one small row per topic partition, as ``kafka_options`` takes them."""
    found: dict[str, dict[int, int]] = {}
    for row in starts.select("topic", "kafka_partition", "start_offset").collect():
        found.setdefault(row.topic, {})[row.kafka_partition] = row.start_offset
    return found


def kafka_options(servers: str, topics: str, starting_offsets: str | dict = "earliest",
                  max_offsets_per_trigger: int | None = None, options: dict | None = None) -> dict[str, str]:
    """The reader options of ``kafka_stream``; making them needs no broker.

    ``starting_offsets`` is ``earliest``, ``latest`` or {topic: {partition: offset}}, where -1 means the latest offset and -2 the earliest.
    Every partition of a named topic must be given. ``options`` are added last.
    """
    if isinstance(starting_offsets, dict):
        missing = set(starting_offsets) - {t.strip() for t in topics.split(",")}
        if missing:
            raise ValueError(f"start offsets for topics that are not read: {sorted(missing)}")
        starting_offsets = json.dumps({t: {str(p): o for p, o in sorted(parts.items())} for t, parts in sorted(starting_offsets.items())})
    found = {"kafka.bootstrap.servers": servers, "subscribe": topics, "startingOffsets": starting_offsets}
    if max_offsets_per_trigger is not None:
        if max_offsets_per_trigger < 1:
            raise ValueError("a batch needs at least one message")
        found["maxOffsetsPerTrigger"] = str(max_offsets_per_trigger)
    return found | {k: str(v) for k, v in (options or {}).items()}


def kafka_stream(spark: SparkSession, servers: str, topics: str, starting_offsets: str | dict = "earliest",
                 max_offsets_per_trigger: int | None = None, options: dict | None = None) -> DataFrame:
    """Subscribe to topics (comma-separated) with the options of ``kafka_options``.

    Needs the Kafka connector on the classpath. ``max_offsets_per_trigger`` bounds a micro-batch, which also bounds the work
    any one key can put on one task per batch.
    """
    reader = spark.readStream.format("kafka").options(**kafka_options(servers, topics, starting_offsets, max_offsets_per_trigger, options))
    raw = reader.load()
    return raw.select(
        "topic", F.col("partition").alias("kafka_partition"), F.col("offset").alias("msg_offset"),
        F.col("timestamp").cast(T.TimestampNTZType()).alias("msg_ts"),
        F.col("value").cast("string").alias("value"))


def socket_stream(spark: SparkSession, host: str, port: int) -> DataFrame:
    """Lines from a TCP socket, one ``value`` per line."""
    return spark.readStream.format("socket").option("host", host).option("port", port).load()


def log_folder_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None,
                      glob: str | None = None, schema: T.StructType = MESSAGE_LOG) -> DataFrame:
    """A message log landed as Parquet files in a folder, read as a stream (new files = new data)."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    return reader.parquet(path)
