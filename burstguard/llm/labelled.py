"""Bounded samples of labelled documents for fitting classifiers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from burstguard.llm.common import whole_text
from burstguard.llm.scratch import Scratch


def id_remainder(divisor: int) -> Column:
    """crc32 of the doc_id as text, modulo ``divisor``; splits rows into fixed folds."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % divisor


def labelled_sample(scratch: Scratch, docs: DataFrame, labels: DataFrame, label: str, fold: Column, rows: int) -> DataFrame:
    """At most ``rows`` labelled documents for which ``fold`` holds: doc_id, text and label.

    The ids are chosen by hash, so the sample is spread over the corpus and does not change
    between runs.  Rows without label are left out.
    """
    known = labels.where(fold & F.col(label).isNotNull()).select("doc_id", F.col(label).cast("int").alias("label")).dropDuplicates(["doc_id"])
    chosen = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows)
    # bounded by ``rows``, so every task can hold it
    return scratch.keep(docs.select("doc_id", whole_text().alias("text")).join(F.broadcast(chosen), "doc_id"), "labelled")
