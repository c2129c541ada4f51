"""First deliveries of messages, known by ranges of the offsets seen so far.

A log delivers messages again after failures, at any later time.  Instead of one entry per
message, the offsets seen are kept as ranges, by topic, partition and block of offsets.  A block
that has come in whole is a single range, however many messages it holds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from burstguard.streaming.layers import LayeredTable

POSITION = ["topic", "kafka_partition", "kafka_offset"]
BLOCK = 100_000  # offsets
WORD = 50  # offsets, a divisor of BLOCK that fits the bits of a long
KEYS = ["topic", "kafka_partition", "block"]

RANGES_SCHEMA = T.StructType(
    [
        T.StructField("topic", T.StringType()),
        T.StructField("kafka_partition", T.IntegerType()),
        T.StructField("block", T.LongType()),
        T.StructField("ranges", T.ArrayType(T.StructType([T.StructField("first", T.LongType()), T.StructField("last", T.LongType())]))),
    ]
)


def seen_offsets(spark: SparkSession, root: str) -> LayeredTable:
    """The table of seen ranges (RANGES_SCHEMA) that a stream keeps under ``root``."""
    return LayeredTable(spark, root, RANGES_SCHEMA, KEYS)


def in_blocks(messages: DataFrame) -> DataFrame:
    return messages.withColumn("block", F.floor(F.col("kafka_offset") / BLOCK))


def _words(messages: DataFrame) -> DataFrame:
    """The offsets of ``messages`` by runs of WORD offsets: one bit each."""
    place = F.pmod("kafka_offset", F.lit(WORD))
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), place.cast("int"))
    word = (F.col("kafka_offset") - place).alias("word")
    return in_blocks(messages).groupBy(*KEYS, word).agg(F.bit_or(bit).alias("bits"))


def first_deliveries(messages: DataFrame, seen: DataFrame) -> DataFrame:
    """One row per position of ``messages`` that no range in ``seen`` covers."""
    ranges = seen.select(*KEYS, F.inline("ranges"))
    once = in_blocks(messages.dropDuplicates(POSITION))
    same_block = [once[key] == ranges[key] for key in KEYS]
    covered = once["kafka_offset"].between(ranges["first"], ranges["last"])
    return once.join(ranges, [*same_block, covered], "left_anti").drop("block")


def with_offsets(seen: DataFrame, messages: DataFrame) -> DataFrame:
    """The ranges of the blocks that ``messages`` touch, with their offsets taken in."""
    places = F.filter(F.sequence(F.lit(0), F.lit(WORD - 1)), lambda place: F.getbit("bits", place) == 1)
    one_by_one = F.transform(places, lambda place: F.struct((F.col("word") + place).alias("first"), (F.col("word") + place).alias("last")))
    whole = F.array(F.struct(F.col("word").alias("first"), (F.col("word") + WORD - 1).alias("last")))
    new = _words(messages).select(*KEYS, F.inline(F.when(F.bit_count("bits") == WORD, whole).otherwise(one_by_one)))
    touched = seen.join(new.select(*KEYS).distinct(), KEYS, "left_semi")
    rows = touched.select(*KEYS, F.inline("ranges")).unionByName(new)
    in_order = Window.partitionBy(*KEYS).orderBy("first")  # at most one row per offset of a block
    reached = F.max("last").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    starts = F.when(F.col("first") <= reached + 1, 0).otherwise(1)
    numbered = rows.withColumn("starts", starts).withColumn("range", F.sum("starts").over(in_order))
    ranges = numbered.groupBy(*KEYS, "range").agg(F.min("first").alias("first"), F.max("last").alias("last"))
    return ranges.groupBy(*KEYS).agg(F.array_sort(F.collect_list(F.struct("first", "last"))).alias("ranges"))
