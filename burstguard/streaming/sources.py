"""Streaming sources for the detectors.

In production the clicks come from the message topic (``kafka`` format, one
JSON value per message); for replays and tests they come from files.  Both give
the same streaming DataFrame shapes, so the detectors do not care.

Message streams hold every delivery.  ``snapshots.start_batches``, which runs all streams of
this package, removes redelivered copies and then the messages that aren't ``wanted``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from burstguard.functions import wire
from burstguard.sources.tables import CLICK_LOG_SCHEMA, CLICK_MESSAGES_SCHEMA

ARRIVAL_BATCH_MS = 10_000


def click_file_stream(spark: SparkSession, path: str, files_per_trigger: int = 1000) -> DataFrame:
    """Decoded clicks from parquet files, oldest file first."""
    return (
        spark.readStream.schema(CLICK_LOG_SCHEMA)
        .option("maxFilesPerTrigger", files_per_trigger)
        .parquet(path)
    )


def message_file_stream(spark: SparkSession, path: str, files_per_trigger: int = 1000) -> DataFrame:
    """Raw messages from parquet files with the message log's fixed schema."""
    return (
        spark.readStream.schema(CLICK_MESSAGES_SCHEMA)
        .option("maxFilesPerTrigger", files_per_trigger)
        .parquet(path)
    )


def message_topic_stream(spark: SparkSession, servers: str, topic: str, starting: str = "latest") -> DataFrame:
    """Raw messages from the click topic, shaped like the message log.

    Needs the Spark Kafka connector on the classpath.
    """
    raw = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("subscribe", topic)
        .option("startingOffsets", starting)
        .load()
    )
    return raw.select(
        F.col("topic"),
        F.col("partition").alias("kafka_partition"),
        F.col("offset").alias("kafka_offset"),
        F.col("timestamp").alias("kafka_time"),
        F.col("key").cast("string").alias("msg_key"),
        F.col("value").cast("string").alias("value"),
    )


def arrival_batch(kafka_time: str = "kafka_time") -> F.Column:
    """The 10-second arrival batch of a message, from its broker time."""
    return F.floor(F.unix_millis(F.col(kafka_time)) / F.lit(ARRIVAL_BATCH_MS)).cast("bigint")


POSITION_COLUMNS = ["topic", "kafka_partition", "kafka_offset", "kafka_time"]
CLICK_COLUMNS = ["type", "ip", "event_time", "url"]
REJECT_COLUMNS = ["original_message", "reason"]


def checked_stream(messages: DataFrame) -> DataFrame:
    """Delivered messages with ``click``, their text parsed once and checked."""
    return wire.with_checked_click(messages).drop("value")


def _clicks(messages: DataFrame, wanted: F.Column, *more: F.Column) -> DataFrame:
    return messages.select(
        wanted.alias("wanted"),
        wire.position_id().alias("id"),
        *[F.col(f"click.{c}") for c in CLICK_COLUMNS],
        arrival_batch().alias("batch_id"),
        *POSITION_COLUMNS,
        *more,
    )


def strict_click_stream(messages: DataFrame, with_rejects: bool = False) -> DataFrame:
    """Messages as clicks with ids, arrival batches and log positions; ``wanted`` marks valid ones.

    With ``with_rejects`` the others keep their text and the reason they fail (REJECT_COLUMNS).
    """
    failure = F.col("click.failure")
    more = [F.col("click.original_message"), failure.alias("reason")] if with_rejects else []
    return _clicks(checked_stream(messages), failure.isNull(), *more)


def lenient_click_stream(messages: DataFrame) -> DataFrame:
    """Messages as clicks with ids, arrival batches and log positions; ``wanted`` marks JSON objects."""
    return _clicks(wire.with_lenient_click(messages), F.col("click").isNotNull())


def rejected_stream(messages: DataFrame) -> DataFrame:
    """Messages with their log position, text and the reason they fail; ``wanted`` marks those that do."""
    failure = F.col("click.failure")
    return checked_stream(messages).select(
        failure.isNotNull().alias("wanted"), *POSITION_COLUMNS, "click.original_message", failure.alias("reason")
    )
