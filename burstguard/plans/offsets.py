"""Consumer-group offset jobs: commits in force, lag, and unconsumed messages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from burstguard.sources.tables import distinct_messages, read_click_messages, read_consumer_offsets

STATE_TABLE_GROUP = "detector-state-table"
SLIDING_GROUP = "detector-stateful"


def commits_in_force(commits: DataFrame) -> DataFrame:
    """Per (group, partition): the commit in force, how many distinct commits, and rollback.

    The commit in force is the latest by commit time, ties to the larger
    offset; it rolled back when any other commit of the key had a larger offset.
    """
    latest = F.max(F.struct("commit_time", "committed_offset"))
    per_key = commits.groupBy("group_id", "kafka_partition").agg(
        latest.alias("latest"),
        F.count_distinct("committed_offset", "commit_time").alias("commits"),
        F.max("committed_offset").alias("highest"),
    )
    return per_key.select(
        "group_id",
        "kafka_partition",
        F.col("latest.committed_offset").alias("committed_offset"),
        F.col("latest.commit_time").alias("commit_time"),
        "commits",
        (F.col("highest") > F.col("latest.committed_offset")).alias("rolled_back"),
    )


def latest_committed_offsets(spark: SparkSession, folder: str) -> DataFrame:
    """The offset in force per consumer group and partition, flagging rollbacks."""
    return commits_in_force(read_consumer_offsets(spark, folder))


def end_offsets(msgs: DataFrame) -> DataFrame:
    """Per partition, the offset after the last message of the log."""
    return msgs.groupBy("kafka_partition").agg((F.max("kafka_offset") + 1).alias("end_offset"))


def consumer_lag_report(spark: SparkSession, folder: str) -> DataFrame:
    """How far each group's committed offset trails the end of each partition."""
    in_force = commits_in_force(read_consumer_offsets(spark, folder))
    ends = end_offsets(read_click_messages(spark, folder)).withColumnRenamed("kafka_partition", "e_partition")
    joined = in_force.join(ends, F.col("kafka_partition") == F.col("e_partition"), "left")
    return joined.select(
        "group_id",
        "kafka_partition",
        "committed_offset",
        "end_offset",
        (F.col("end_offset") - F.col("committed_offset")).alias("lag"),
    )


def unconsumed(msgs: DataFrame, commits: DataFrame, group: str) -> DataFrame:
    """Messages at or after a group's offsets in force; uncommitted partitions give none."""
    in_force = commits_in_force(commits.where(F.col("group_id") == group)).select(
        F.col("kafka_partition").alias("c_partition"), "committed_offset"
    )
    joined = msgs.join(
        in_force,
        (F.col("kafka_partition") == F.col("c_partition")) & (F.col("kafka_offset") >= F.col("committed_offset")),
        "inner",
    )
    return joined.drop("c_partition", "committed_offset")


def messages_after_commit(spark: SparkSession, folder: str, group: str = STATE_TABLE_GROUP) -> DataFrame:
    """The messages a consumer group has not consumed yet."""
    pending = unconsumed(read_click_messages(spark, folder), read_consumer_offsets(spark, folder), group)
    return distinct_messages(pending).select("kafka_partition", "kafka_offset", "kafka_time", "value")


def split_at_commits(msgs: DataFrame, commits: DataFrame, group: str) -> tuple[DataFrame, DataFrame]:
    """The messages below a group's offsets in force, and those at or after them.

    Offsets count by topic and partition; partitions without a commit are in neither part.
    """
    keys = ["topic", "kafka_partition"]
    latest = F.max(F.struct("commit_time", "committed_offset"))["committed_offset"]
    in_force = commits.where(F.col("group_id") == group).groupBy(*keys).agg(latest.alias("committed"))
    placed = msgs.join(in_force, keys)
    consumed = F.col("kafka_offset") < F.col("committed")
    return placed.where(consumed).select(*msgs.columns), placed.where(~consumed).select(*msgs.columns)
