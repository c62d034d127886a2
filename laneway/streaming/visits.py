"""Structured Streaming jobs over a visit message stream.

Each ``start_*`` function takes any streaming frame with the message-log columns, a sink folder and a
checkpoint folder, and returns the running query. State and progress live in the checkpoint, and every
batch writes its own partition of the sink, so a restart neither loses nor repeats output.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from laneway.functions.text import space_tokens, user_ids
from laneway.streaming.batches import read_batches, resumable_stream, write_batch

MESSAGE_KEY = ["topic", "kafka_partition", "msg_offset"]


def _start(df: DataFrame, fn, checkpoint: str, trigger: dict | None, mode: str = "append") -> StreamingQuery:
    return resumable_stream(df, checkpoint, fn, trigger, mode)


def start_running_distinct_users(stream: DataFrame, sink: str, checkpoint: str,
                                 trigger: dict | None = None) -> StreamingQuery:
    """Exact running count of distinct user ids, written only for batches where it grows.

    The de-duplication state keeps every user id seen (exact counting needs them all). Each batch
    passes on only ids never seen before; the sink adds their number to the last total it stored,
    which it reads from its own earlier batches, so the total survives restarts.
    """
    new_ids = stream.select(F.explode(user_ids("value")).alias("user_id")).dropDuplicates(["user_id"])

    def emit(batch: DataFrame, batch_id: int) -> None:
        n_new = batch.count()  # the only action on the batch itself
        if n_new == 0:
            return
        spark = batch.sparkSession
        done = read_batches(spark, sink, "distinct_users bigint, batch_id bigint")
        last = done.where(F.col("batch_id") < batch_id).agg(F.max("distinct_users")).first()[0] or 0
        write_batch(spark.createDataFrame([(last + n_new,)], "distinct_users bigint"), sink, batch_id)

    return _start(new_ids, emit, checkpoint, trigger)


def start_running_word_count(stream: DataFrame, sink: str, checkpoint: str,
                             trigger: dict | None = None) -> StreamingQuery:
    """Cumulative count per token; each batch writes the tokens whose count changed.

    Message copies are dropped by their (topic, partition, offset) key before counting. The count is a
    streaming aggregation, partially combined within each task before its shuffle.
    """
    tokens = (stream.dropDuplicates(MESSAGE_KEY)
              .select(F.explode(space_tokens("value")).alias("token"))
              .groupBy("token").agg(F.count(F.lit(1)).alias("count")))

    def emit(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, sink, batch_id)

    return _start(tokens, emit, checkpoint, trigger, mode="update")


def latest_word_counts(spark, sink: str) -> DataFrame:
    """The current count of every token: its value in the latest batch that changed it."""
    b = read_batches(spark, sink, "token string, count bigint, batch_id bigint")
    return b.groupBy("token").agg(F.max_by("count", "batch_id").alias("count"))


def start_batch_word_count(stream: DataFrame, sink: str, checkpoint: str,
                           trigger: dict | None = None) -> StreamingQuery:
    """Token counts within each micro-batch, copies included, with no state between batches."""
    def emit(batch: DataFrame, batch_id: int) -> None:
        counts = (batch.select(F.explode(space_tokens("value")).alias("token"))
                  .groupBy("token").agg(F.count(F.lit(1)).alias("count"))).persist()
        try:
            if not counts.isEmpty():
                write_batch(counts, sink, batch_id)
        finally:
            counts.unpersist()

    return _start(stream, emit, checkpoint, trigger)


def start_batch_offset_ranges(stream: DataFrame, sink: str, checkpoint: str,
                              trigger: dict | None = None) -> StreamingQuery:
    """Per batch and topic partition: the smallest offset read and the largest plus one (exclusive)."""
    def emit(batch: DataFrame, batch_id: int) -> None:
        ranges = batch.groupBy("topic", "kafka_partition").agg(
            F.min("msg_offset").alias("from_offset"), (F.max("msg_offset") + 1).alias("until_offset")).persist()
        try:
            if not ranges.isEmpty():
                write_batch(ranges, sink, batch_id)
        finally:
            ranges.unpersist()

    return _start(stream, emit, checkpoint, trigger)


def start_sink_nonempty_batches(stream: DataFrame, sink: str, checkpoint: str,
                                trigger: dict | None = None) -> StreamingQuery:
    """Every non-empty batch delivered with its batch id and processing time; empty batches skipped."""
    def emit(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            if batch.isEmpty():
                return
            arrived = dt.datetime.now(dt.timezone.utc)
            out = batch.select(F.lit(arrived).cast("timestamp").alias("arrived_at"),
                               "topic", "kafka_partition", "msg_offset", "value")
            write_batch(out, sink, batch_id)
        finally:
            batch.unpersist()

    return _start(stream, emit, checkpoint, trigger)


def start_replay_from_offsets(stream: DataFrame, starts: DataFrame, sink: str, checkpoint: str,
                              trigger: dict | None = None) -> StreamingQuery:
    """Reprocess a log from given starting offsets (topic, kafka_partition, start_offset).

    Partitions without a start are read from their first offset. ``starts`` has one row per topic
    partition, so the stream-static join against it is small. Message copies appear once.
    """
    joined = stream.join(F.broadcast(starts), ["topic", "kafka_partition"], "left")
    kept = (joined.where(F.col("start_offset").isNull() | (F.col("msg_offset") >= F.col("start_offset")))
            .drop("start_offset").dropDuplicates(MESSAGE_KEY))

    def emit(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, sink, batch_id)

    return _start(kept, emit, checkpoint, trigger)


def batch_word_count(stream: DataFrame, sink: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Word counts within each micro-batch, tagged with the batch id; no state between batches."""
    return start_batch_word_count(stream, sink, checkpoint, trigger)
