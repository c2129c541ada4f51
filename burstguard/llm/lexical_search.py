"""Ranked word search: exact top documents for each item of a query set.

A document is a vector of impacts, one per term, that grow with the term's frequency and
shrink with the document's length; an item is a vector of term weights.  The score is their
inner product.  Each task holds its documents by falling vector length and scores them in
buckets.  By the Cauchy-Schwarz inequality, a bucket whose longest vector can't reach an
item's k-th best score is skipped, and so is all that follows.  Inside a bucket the values at the item's heaviest
terms bound what a document can still reach.  Survivors are scored exactly in integers.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from functools import reduce
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from burstguard.llm.common import read_corpus_table, whole_text
from burstguard.llm.components import stored
from burstguard.llm.scratch import Scratch

FOCUS = 6  # heaviest terms of an item whose values bound a document's score
BUCKET = 512  # documents
SLACK = 1 + 1e-9  # more than the rounding errors of a bound

_plain = bytes(c if chr(c).isalnum() or c > 127 else 32 for c in range(256)).lower()


def terms(text: str) -> list[bytes]:
    """Runs of letters, digits and all signs beyond ASCII, with A-Z in lower case."""
    return text.encode().translate(_plain).split()


def term_frequencies(docs: DataFrame, vocabulary: dict[bytes, int]) -> DataFrame:
    """doc_id, n (terms in all) and, for terms of the vocabulary, their numbers and frequencies."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, numbers, frequencies = [], [], []
            for text in batch.column(1):
                words = terms(text.as_py())
                found = {vocabulary[w]: n for w, n in Counter(words).items() if w in vocabulary}
                sizes.append(len(words))
                numbers.append(list(found))
                frequencies.append(list(found.values()))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(numbers, pa.list_(pa.int32())), pa.array(frequencies, pa.list_(pa.int64()))],
                ["doc_id", "n", "terms", "tf"],
            )

    return docs.select(F.col("doc_id").cast("long"), whole_text()).mapInArrow(count, "doc_id long, n long, terms array<int>, tf array<long>")


def impact(tf: Column, length: Column) -> Column:
    """What one occurrence profile adds per unit of weight; ``length`` is 100 for an average document."""
    return F.call_function("div", 1_000_000_000 * tf, 1000 * tf + 8 * length)


class ItemVector:
    """An item's terms and weights, the heaviest first, and its best documents so far."""

    def __init__(self, numbers: list[int], weights: np.ndarray, k: int):
        self.terms = np.array(sorted(numbers, key=lambda n: (-weights[n], n)), np.int64)
        self.weights = weights[self.terms]
        self.k = k
        squares = self.weights.astype(float) ** 2
        self.length = math.sqrt(squares.sum()) * SLACK
        self.rest = math.sqrt(squares[FOCUS:].sum()) * SLACK
        self.scores, self.ids = np.empty(0, np.int64), np.empty(0, np.int64)

    def visit(self, impacts: np.ndarray, lengths: np.ndarray, ids: np.ndarray) -> None:
        """Score a bucket: ``impacts`` has a row per term and a column per document."""
        least = self.scores[-1] if len(self.scores) == self.k else 1
        if self.length * lengths[0] < least:
            return
        focus = impacts[self.terms[:FOCUS]].astype(float)
        beside = np.sqrt(np.maximum(lengths**2 * SLACK - (focus**2).sum(axis=0), 0))
        hopeful = np.flatnonzero((self.weights[:FOCUS] @ focus + self.rest * beside) * SLACK >= least)
        if len(hopeful):
            scores = self.weights @ impacts[np.ix_(self.terms, hopeful)]
            good = scores >= least
            scores, found = np.append(self.scores, scores[good]), np.append(self.ids, ids[hopeful[good]])
            best = np.lexsort((found, -scores))[: self.k]
            self.scores, self.ids = scores[best], found[best]


def _search_block(scratch: Scratch, docs: DataFrame, items: list[tuple], k: int) -> DataFrame:
    """Best documents of each task for the given items (item_id, text)."""
    asked = [(item_id, set(terms(text))) for item_id, text in items]
    vocabulary = {word: n for n, word in enumerate(sorted(set().union(*(words for _, words in asked))))}
    held = scratch.keep(term_frequencies(docs, vocabulary), "term-frequencies")
    count, total = held.agg(F.count_if(F.col("n") > 0), F.coalesce(F.sum("n"), F.lit(0))).first()
    holders = dict(held.select(F.explode("terms").alias("term")).groupBy("term").count().collect())
    weights = np.array([math.floor(1000 * math.log((2 * count + 2) / (2 * holders.get(n, 0) + 1))) for n in range(len(vocabulary))], np.int64)
    numbers = [(item_id, [vocabulary[w] for w in words]) for item_id, words in asked if words]

    length = 10 + F.call_function("div", 90 * F.col("n") * F.lit(count), F.lit(max(total, 1)))
    impacts = held.where((F.size("terms") > 0) & F.col("doc_id").isNotNull()).withColumn("length", length)
    impacts = impacts.select("doc_id", "terms", F.transform("tf", lambda tf: impact(tf, F.col("length"))).alias("impacts"))
    norm = F.sqrt(F.aggregate("impacts", F.lit(0.0), lambda total, x: total + x.cast("double") * x))
    ordered = impacts.withColumn("norm", norm).sortWithinPartitions(F.desc("norm"))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vectors = [ItemVector(own, weights, k) for _, own in numbers]
        for batch in batches:
            for at in range(0, len(batch), BUCKET):
                part = batch.slice(at, BUCKET)
                rows = np.repeat(np.arange(len(part)), part.column("terms").value_lengths().to_numpy())
                table = np.zeros((len(vocabulary), len(part)), np.int64)
                table[part.column("terms").flatten().to_numpy(), rows] = part.column("impacts").flatten().to_numpy()
                lengths, ids = part.column("norm").to_numpy(), part.column("doc_id").to_numpy()
                for vector in vectors:
                    vector.visit(table, lengths, ids)
        for (item_id, _), vector in zip(numbers, vectors):
            yield pa.RecordBatch.from_arrays([pa.array([item_id] * len(vector.ids), pa.int64()), pa.array(vector.ids), pa.array(vector.scores)], ["item_id", "doc_id", "score"])

    return scratch.keep(ordered.mapInArrow(search, "item_id long, doc_id long, score long"), "hits")


def ranked_search(spark: SparkSession, docs: DataFrame, items: DataFrame, k: int = 10, block: int = 500) -> DataFrame:
    """The k documents with the highest scores for each item: item_id, rank from 1, doc_id, score.

    Equal scores are ranked by doc_id, and documents that share no term with weight are left out.
    The query set ``items`` (item_id, text) is worked off in blocks of ``block`` items, which
    each task can hold.  Rows of one item_id are one item with the terms of all.  Null and empty texts have no
    terms.  Documents without doc_id count in the statistics but are not returned; rows that
    repeat a doc_id are documents of their own.
    """
    whole = items.where(F.col("item_id").isNotNull()).groupBy("item_id").agg(F.concat_ws("\n", F.collect_set("text")).alias("text"))
    with Scratch(spark) as scratch:
        hits = [_search_block(scratch, docs, some, k) for some in batched(whole.orderBy("item_id").toLocalIterator(), block)]
        hits = reduce(DataFrame.unionByName, hits, spark.createDataFrame([], "item_id long, doc_id long, score long"))
        best = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
        ranked = hits.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
        return stored(spark, ranked.select("item_id", "rank", "doc_id", "score"), "ranked")


def benchmark_matches(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents closest to each benchmark item, to look for leaked test passages."""
    docs, items = (read_corpus_table(spark, folder, name) for name in ("documents", "benchmark"))
    return ranked_search(spark, docs, items)
