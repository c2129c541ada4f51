"""Accounts for every message of the log in a detector's output."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from burstguard.sources.tables import distinct_messages

POSITION = ["kafka_partition", "kafka_offset"]


def accounts(messages: DataFrame, labels: DataFrame, rejects: DataFrame) -> DataFrame:
    """Per log position, how often it is in the log (0 or 1), labelled, labelled as bot, and rejected.

    ``labels`` and ``rejects`` carry the log position of each row they hold.
    """
    none = F.lit(0)
    logged = distinct_messages(messages.select(*POSITION, "kafka_time"))
    parts = [
        (logged, F.lit(1), none, none, none),
        (labels, none, F.lit(1), F.col("is_bot").cast("int"), none),
        (rejects, none, none, none, F.lit(1)),
    ]
    rows = None
    for part, message, labelled, bot, rejected in parts:
        part = part.select(
            *POSITION, "kafka_time", message.alias("messages"), labelled.alias("labelled"),
            bot.alias("bot_clicks"), rejected.alias("rejected"),
        )
        rows = part if rows is None else rows.unionByName(part)
    return rows.groupBy(*POSITION).agg(
        F.max("kafka_time").alias("kafka_time"),
        *[F.sum(c).alias(c) for c in ("messages", "labelled", "bot_clicks", "rejected")],
    )


def misplaced(positions: DataFrame) -> DataFrame:
    """The positions of :func:`accounts` that are missing from the output or in it more than once."""
    return positions.where(F.col("labelled") + F.col("rejected") != F.col("messages"))


def accounts_by_hour(messages: DataFrame, labels: DataFrame, rejects: DataFrame) -> DataFrame:
    """Messages, labelled and rejected ones per partition and hour of arrival."""
    return accounts(messages, labels, rejects).groupBy(
        "kafka_partition", F.date_trunc("hour", "kafka_time").alias("hour_start")
    ).agg(*[F.sum(c).alias(c) for c in ("messages", "labelled", "bot_clicks", "rejected")])
