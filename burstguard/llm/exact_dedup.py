"""Exact deduplication by 128-bit content hash with a byte comparison in each group."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from burstguard.llm.common import read_corpus_table, whole_text


def content_hash(text: Column) -> Column:
    """128-bit hash of a text's bytes."""
    return F.unhex(F.md5(text))


def exact_copies(docs: DataFrame, hash_of: Callable[[Column], Column] = content_hash) -> DataFrame:
    """For each row, the group of identical texts it belongs to and the row that stays.

    Returns doc_id, keep_id (the group's largest doc_id), group_size, kept and
    text_sha256, one row per input row.  Null counts as empty text.  Rows that repeat a
    doc_id are counted as copies and all report kept when that doc_id stays; rows
    without doc_id stay only if no copy has one.

    Texts are grouped by hash and then by their bytes, so texts that share a hash stay
    apart.  The grouping combines copies before the shuffle: however many copies a text
    has, each task sends it once.  Rows find their group by hash and digest, without text.
    """
    rows = docs.select("doc_id", whole_text().alias("text")).withColumn("hash", hash_of(F.col("text")))
    same_bytes = rows.groupBy("hash", "text").agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
    groups = same_bytes.select("hash", F.sha2("text", 256).alias("text_sha256"), "keep_id", "group_size")
    members = rows.select("doc_id", "hash", F.sha2("text", 256).alias("text_sha256"))
    return members.join(groups, ["hash", "text_sha256"]).select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256"
    )


def without_copies(docs: DataFrame, hash_of: Callable[[Column], Column] = content_hash) -> DataFrame:
    """One row of ``docs`` for each different text, the one with the largest doc_id.

    The row keeps all its columns.  Null counts as empty text, and rows without doc_id give
    way to those that have one.  Texts are grouped as in ``exact_copies``.
    """
    others = [c for c in docs.columns if c != "text"]
    row = F.struct(F.col("text").isNull().alias("no_text"), F.struct(*others).alias("others"))
    first = F.coalesce(F.col("doc_id").cast("long"), F.lit(-(2**63)))
    stays = docs.groupBy(hash_of(whole_text()).alias("hash"), whole_text().alias("text")).agg(F.max_by(row, first).alias("row"))
    text = F.when(~F.col("row.no_text"), F.col("text"))
    return stays.select(*(text.alias(c) if c == "text" else F.col("row.others")[c].alias(c) for c in docs.columns))


def document_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Group of identical texts and surviving row for every document."""
    return exact_copies(read_corpus_table(spark, folder, "documents"))
