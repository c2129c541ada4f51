"""Streaming validation: valid clicks onward, invalid messages to a quarantine.

Redelivered copies of a message are dropped.  The detectors run
:func:`start_reject_stream` beside their label stream over the same messages, so
that labels and rejects together account for every message.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from burstguard.functions import wire
from burstguard.streaming.layers import epoch_folder
from burstguard.streaming.snapshots import start_batches
from burstguard.streaming.sources import CLICK_COLUMNS, arrival_batch, checked_stream, rejected_stream


def start_quarantine_stream(
    messages: DataFrame, clicks_root: str, quarantine_root: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Validate a message stream; write clicks and rejects into one folder per micro-batch.

    A retried micro-batch overwrites its folders as a whole, so it cannot duplicate rows.
    """

    def process(batch: DataFrame, epoch: int) -> None:
        position = ["kafka_partition", "kafka_offset"]
        clicks = batch.where(F.col("click.failure").isNull()).select(
            *position,
            wire.position_id().alias("id"),
            *[F.col(f"click.{c}") for c in CLICK_COLUMNS],
            arrival_batch().alias("batch_id"),
        )
        rejects = batch.where(F.col("click.failure").isNotNull()).select(
            *position, "click.original_message", F.col("click.failure").alias("reason")
        )
        clicks.write.mode("overwrite").parquet(epoch_folder(clicks_root, epoch))
        rejects.write.mode("overwrite").parquet(epoch_folder(quarantine_root, epoch))

    return start_batches(checked_stream(messages), process, checkpoint, available_now)


def start_reject_stream(
    messages: DataFrame, quarantine_path: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Write the invalid messages of a stream, once each, with position, text and reason."""

    def process(batch: DataFrame, epoch: int) -> None:
        batch.write.mode("overwrite").parquet(epoch_folder(quarantine_path, epoch))

    return start_batches(rejected_stream(messages), process, checkpoint, available_now)
