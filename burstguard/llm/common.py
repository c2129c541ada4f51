"""Helpers shared by the corpus operators: reading tables and tokenizer files."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def read_corpus_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def whole_text(column: str = "text") -> Column:
    """The text column with null read as empty text."""
    return F.coalesce(F.col(column), F.lit(""))


def tokenizer_bytes(name: str, folder: str | None = None) -> bytes:
    """Content of a tokenizer file, read once on the driver and sent to the tasks.

    ``folder`` defaults to the environment variable TOKENIZER_DIR.  The files are
    vocabularies of a few megabytes, whatever the size of the corpus.
    """
    return Path(folder or os.environ["TOKENIZER_DIR"], name).read_bytes()
