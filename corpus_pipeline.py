"""Prepares a document corpus for training: from raw documents to packed sequences.

Each stage works on all documents that the stage before it kept, and its result is
written as Parquet to the shared scratch folder before the next one reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from burstguard.llm.common import read_corpus_table, tokenizer_bytes
from burstguard.llm.components import stored
from burstguard.llm.exact_dedup import without_copies
from burstguard.llm.near_dedup import without_near_duplicates
from burstguard.llm.packing import pack
from burstguard.llm.scratch import Scratch
from burstguard.llm.secret_scan import mask_secrets
from burstguard.llm.toxicity import learn_toxicity, without_toxic


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that a model learned from the labelled ones does not find toxic."""
    return without_toxic(docs, learn_toxicity(spark, docs, read_corpus_table(spark, sf_dir, "labels")))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of identical texts."""
    return without_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of nearly identical texts."""
    return without_near_duplicates(spark, docs)


def hide_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with secrets in their texts masked."""
    return mask_secrets(spark, docs).withColumn("n_chars", F.length("text").cast("long"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The training sequences: the text of each part of each document, and where it lies."""
    return pack(docs, tokenizer_bytes("byte_bpe_50k.tiktoken"), texts=True)


STAGES = [
    ("toxicity", drop_toxic),
    ("exact copies", drop_exact_copies),
    ("near copies", drop_near_copies),
    ("secrets", hide_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    with Scratch(spark) as scratch:
        for name, stage in STAGES[:-1]:
            docs = scratch.keep(stage(spark, docs, sf_dir), name.replace(" ", "-"))
        return stored(spark, STAGES[-1][1](spark, docs, sf_dir), "sequences")
