"""Removes lines that earlier documents already hold, batch by batch, in Spark SQL functions.

A line is known by a 128-bit hash of its trimmed, lower-cased text.  The hashes seen so far
lie in sorted runs, bucketed tables that join without a shuffle.  A new batch of documents
is anti-joined with each run; what is left are lines nobody held before, and they become the
next run.  Runs of one level are merged once there are enough of them, so a batch meets few
runs however many batches came before, and each hash is rewritten once per level.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from burstguard.llm.common import read_corpus_table, whole_text
from burstguard.llm.components import stored
from burstguard.llm.scratch import Scratch

BLANK = " \t\n\x0b\f\r"
CAPITALS, SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
SHORTEST = 10  # shorter lines, such as list marks or "Contents", are left alone
LAST_ID = 2**63 - 1  # stands for a missing doc_id, which comes after all others
HASH = ["high", "low"]


def text_lines(text: Column) -> Column:
    return F.split(text, "\n", -1)


def _position() -> list[Column]:
    """Columns id and version, which tell a document and, if its id repeats, its text."""
    return [F.coalesce(F.col("doc_id").cast("long"), F.lit(LAST_ID)).alias("id"), F.xxhash64(whole_text()).alias("version")]


def hashed_lines(docs: DataFrame) -> DataFrame:
    """id, version, place (from 1), high and low of every line that is long enough."""
    lines = docs.select(*_position(), F.posexplode(text_lines(F.translate(whole_text(), CAPITALS, SMALL))).alias("place", "line"))
    keys = lines.select("id", "version", (F.col("place") + 1).alias("place"), F.trim("line", F.lit(BLANK)).alias("key"))
    long = keys.where(F.length("key") >= SHORTEST)
    return long.select("id", "version", "place", F.xxhash64("key").alias("high"), F.xxhash64(F.lit(1), "key").alias("low"))


class LineRuns:
    """The line hashes of all batches so far, in levelled sorted runs.

    Batches have to come by rising doc_id.  ``buckets`` is the number of files of a run and
    of tasks that join it, by default the session's number of shuffle partitions.
    """

    def __init__(self, scratch: Scratch, runs_per_level: int = 2, buckets: int | None = None):
        self.spark, self._scratch, self._most = scratch.spark, scratch, runs_per_level
        self._buckets = buckets or int(self.spark.conf.get("spark.sql.shuffle.partitions"))
        self.levels: list[list[str]] = [[]]  # tables of each level

    def __enter__(self) -> LineRuns:
        return self

    def __exit__(self, *_) -> None:
        for table in sum(self.levels, []):
            self.spark.sql(f"DROP TABLE {table}")

    def _write(self, rows: DataFrame, level: int) -> DataFrame:
        """Add a run; its rows must already be dealt by hash."""
        table = f"line_run_{uuid.uuid4().hex}"
        rows.write.bucketBy(self._buckets, *HASH).sortBy(*HASH).option("path", self._scratch.path("line-run")).saveAsTable(table)
        self.levels[level].append(table)
        return self.spark.table(table)

    def _compact(self) -> None:
        """Merge the runs of each full level into one of the next level."""
        for level, tables in enumerate(self.levels):
            if len(tables) >= self._most:
                if level + 1 == len(self.levels):
                    self.levels.append([])
                whole = reduce(DataFrame.unionByName, map(self.spark.table, tables))
                self._write(whole.repartition(self._buckets, *HASH), level + 1)
                self.levels[level] = []
                for table in tables:
                    self.spark.sql(f"DROP TABLE {table}")

    def unseen(self, lines: DataFrame) -> DataFrame:
        """high, low and first (the smallest id that holds it) of the lines that no run holds."""
        own = lines.groupBy(*HASH).agg(F.min("id").alias("first"))
        return reduce(lambda rest, table: rest.join(self.spark.table(table).hint("merge"), HASH, "left_anti"), sum(self.levels, []), own)

    def add(self, lines: DataFrame) -> DataFrame:
        """Take in a batch of hashed lines; returns those that an earlier document holds.

        Within the batch the smallest id keeps a line, with all its repetitions.
        """
        self._compact()
        first = self._write(self.unseen(lines), 0)
        # the id is part of the key, so even a line of a third of all documents is spread
        return lines.join(first.withColumnRenamed("first", "id"), [*HASH, "id"], "left_anti")


def repeated_lines(spark: SparkSession, docs: DataFrame, batches: int = 4) -> DataFrame:
    """id, version and places (sorted) of the lines to drop from each document that has any.

    The documents go through the runs in ``batches`` ranges of doc_id.
    """
    bounds = docs.select(F.percentile_approx("doc_id", [n / batches for n in range(1, batches)])).first()[0] or []
    bounds = [None, *sorted(set(bounds)), None]
    with Scratch(spark) as scratch, LineRuns(scratch) as runs:
        dropped = []
        for low, high in zip(bounds, bounds[1:]):
            inside = F.lit(True) if low is None else F.col("doc_id") > low
            inside = inside & (F.col("doc_id") <= high) if high is not None else inside | F.col("doc_id").isNull()
            lines = scratch.keep(hashed_lines(docs.where(inside)), "lines")
            dropped.append(scratch.keep(runs.add(lines), "repeated"))
        places = reduce(DataFrame.unionByName, dropped).groupBy("id", "version").agg(F.array_sort(F.collect_set("place")).alias("places"))
        return stored(spark, places, "repeated-lines")


def without_repeated_lines(spark: SparkSession, docs: DataFrame, batches: int = 4) -> DataFrame:
    """``docs`` without the lines that a document with a smaller doc_id holds too.

    Lines are compared without white space at their ends and without regard to A-Z or a-z;
    those under SHORTEST characters always stay.  Adds n_lines, the lines before, and
    n_dropped.  A text that loses nothing stays as it is, null included.  Documents without
    doc_id come last and count as one; rows that repeat a doc_id are one document as well.
    """
    places = repeated_lines(spark, docs, batches)
    id_, version = _position()
    joined = docs.join(places, (places["id"] == id_) & (places["version"] == version), "left")
    count = F.size(text_lines(whole_text()))

    def kept(lines: Column) -> Column:
        stay = F.array_except(F.sequence(F.lit(1), F.size(lines)), places["places"])
        return F.array_join(F.transform(stay, lambda n: F.get(lines, n - 1)), "\n")

    # the list binds the lines, so that they are cut once and not for every place
    shorter = F.get(F.transform(F.array(text_lines(docs["text"])), kept), F.lit(0))
    text = F.when(places["places"].isNull(), docs["text"]).otherwise(shorter)
    dropped = F.coalesce(F.size(places["places"]), F.lit(0)).cast("long")
    return joined.select(*(text.alias(c) if c == "text" else docs[c] for c in docs.columns), count.cast("long").alias("n_lines"), dropped.alias("n_dropped"))


def document_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Lines dropped from every document, with a digest of what is left."""
    docs = read_corpus_table(spark, folder, "documents").select("doc_id", "text")
    return without_repeated_lines(spark, docs).select("doc_id", "n_lines", "n_dropped", F.sha2(whole_text(), 256).alias("kept_sha256"))
