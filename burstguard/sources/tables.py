"""Readers for the click-stream tables, each with its fixed schema.

Every reader takes the folder holding the tables and reads one parquet table with
an explicit schema, so nothing is inferred and Catalyst can prune columns and
push filters into the scan.

* ``click_messages``: the raw message log of the click topic, one row per
  delivered message (partition, offset, broker time, key, JSON value).
* ``click_log``: decoded clicks with their arrival micro-batch ``batch_id``.
* ``host_states``: the stored per-host detector state, ``ip -> state_json``.
* ``consumer_offsets``: the commit history of the detector consumer groups.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.errors import AnalysisException

CLICK_MESSAGES_SCHEMA = T.StructType(
    [
        T.StructField("topic", T.StringType()),
        T.StructField("kafka_partition", T.IntegerType()),
        T.StructField("kafka_offset", T.LongType()),
        T.StructField("kafka_time", T.TimestampType()),
        T.StructField("msg_key", T.StringType()),
        T.StructField("value", T.StringType()),
    ]
)

CLICK_LOG_SCHEMA = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("type", T.StringType()),
        T.StructField("ip", T.StringType()),
        T.StructField("event_time", T.LongType()),
        T.StructField("url", T.StringType()),
        T.StructField("batch_id", T.LongType()),
    ]
)

HOST_STATES_SCHEMA = T.StructType(
    [
        T.StructField("ip", T.StringType()),
        T.StructField("state_json", T.StringType()),
    ]
)

CONSUMER_OFFSETS_SCHEMA = T.StructType(
    [
        T.StructField("group_id", T.StringType()),
        T.StructField("topic", T.StringType()),
        T.StructField("kafka_partition", T.IntegerType()),
        T.StructField("committed_offset", T.LongType()),
        T.StructField("commit_time", T.TimestampType()),
    ]
)

SCHEMAS = {
    "click_messages": CLICK_MESSAGES_SCHEMA,
    "click_log": CLICK_LOG_SCHEMA,
    "host_states": HOST_STATES_SCHEMA,
    "consumer_offsets": CONSUMER_OFFSETS_SCHEMA,
}


def table_path(folder: str, name: str) -> str:
    return os.path.join(folder, f"{name}.parquet")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one of the click-stream tables with its fixed schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(folder, name))


def read_click_messages(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "click_messages")


def read_click_log(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "click_log")


def read_consumer_offsets(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "consumer_offsets")


def read_host_states(spark: SparkSession, folder: str) -> DataFrame:
    """The stored host state table; a missing table reads as an empty one."""
    return read_state_snapshot(spark, table_path(folder, "host_states"))


def read_state_snapshot(spark: SparkSession, path: str) -> DataFrame:
    """Read a host state snapshot folder; a missing one reads as an empty table."""
    try:
        df = spark.read.schema(HOST_STATES_SCHEMA).parquet(path)
        df.schema  # resolves the path now, so a missing folder fails here
        return df
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" in str(exc) or "Path does not exist" in str(exc):
            return spark.createDataFrame([], HOST_STATES_SCHEMA)
        raise


def distinct_messages(messages: DataFrame) -> DataFrame:
    """One row per message position.

    A redelivered message repeats its (partition, offset) with identical columns,
    so dropping duplicates on the position keeps exactly one copy of each.
    """
    return messages.dropDuplicates(["kafka_partition", "kafka_offset"])


def kafka_time_ms(col: str = "kafka_time") -> F.Column:
    """Broker append time as epoch milliseconds (floored)."""
    return F.unix_millis(F.col(col))
