"""MinHash near-deduplication: banded candidates, checked signatures, exact links, components.

A document is the set of its word shingles.  Universal hash minima estimate how much two
sets overlap, and bands of minima bring similar documents into common buckets.

Buckets can hold a large part of the corpus, so their pairs are never listed.  First every
member is compared with one member of its bucket, which settles nearly all groups of
copies.  Then only members that ended in different components are compared with the
others, by signature first.  Each link is confirmed on the full shingle sets.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from burstguard.llm.common import read_corpus_table, whole_text
from burstguard.llm.components import connected_components, stored
from burstguard.llm.scratch import Scratch

BANDS, ROWS = 40, 5  # a pair at similarity 0.8 shares no bucket with probability 1e-7
MINIMA = BANDS * ROWS
SLACK = 0.12  # estimates may fall short by this much, over four standard deviations
BROADCAST_IDS = 1_000_000  # ids sent to every task at most, 8 MB; more are joined by shuffle

_random = np.random.default_rng(20240607)
_FACTORS = _random.integers(0, 2**31, MINIMA, np.uint32) * np.uint32(2) + np.uint32(1)
_SHIFTS = _random.integers(0, 2**32, MINIMA, np.uint32)
_PLACES = _random.integers(0, 2**63, 64, np.uint64) * np.uint64(2) + np.uint64(1)


def shingle_set(text: str, words: int) -> np.ndarray:
    """Sorted 64-bit hashes of the distinct shingles of ``words`` words.

    Only A-Z are lower-cased; words are separated by ASCII white space.  A text with fewer
    words is one shingle, a text without words has none.
    """
    parts = text.encode().lower().split()
    if not parts:
        return np.empty(0, np.uint64)
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, parts), np.uint64, len(parts))
    size = min(words, len(parts))
    count = len(parts) - size + 1
    mixed = np.zeros(count, np.uint64)
    for n in range(size):
        mixed += hashes[n : n + count] * _PLACES[n]
    return np.unique(mixed)


def signature(shingles: np.ndarray) -> np.ndarray:
    """Minimum of the set under each universal hash function."""
    lowest = np.full(MINIMA, 2**32 - 1, np.uint32)
    keys = (shingles >> np.uint64(32)).astype(np.uint32)
    for at in range(0, len(keys), 2048):
        part = keys[None, at : at + 2048] * _FACTORS[:, None]
        part += _SHIFTS[:, None]
        lowest = np.minimum(lowest, part.min(axis=1))
    return lowest


def buckets(minima: np.ndarray) -> np.ndarray:
    """One bucket per band of a signature."""
    return np.array([xxhash.xxh64_intdigest(minima[n : n + ROWS].tobytes(), n) for n in range(0, MINIMA, ROWS)], np.uint64)


def _sketches(docs: DataFrame, words: int) -> DataFrame:
    """Size, digest, buckets and short signature (the last byte of each minimum) of each row."""

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, digests, bands, shorts = [], [], [], []
            for text in batch.column(1):
                shingles = shingle_set(text.as_py(), words)
                sizes.append(len(shingles))
                minima = signature(shingles) if len(shingles) else None
                digests.append(None if minima is None else hashlib.md5(shingles.tobytes()).digest())
                bands.append(None if minima is None else buckets(minima).view(np.int64))
                shorts.append(None if minima is None else minima.astype(np.uint8).tobytes())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(digests, pa.binary()), pa.array(bands, pa.list_(pa.int64())), pa.array(shorts, pa.binary())],
                ["doc_id", "n_shingles", "digest", "buckets", "short"],
            )

    return docs.select("doc_id", whole_text()).mapInArrow(sketch, "doc_id long, n_shingles long, digest binary, buckets array<long>, short binary")


def _similar_by_signature(pairs: DataFrame, classes: DataFrame, least: float) -> DataFrame:
    """Pairs (u, v) whose signatures allow a similarity of ``least``."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), 4096):
                part = batch.slice(at, 4096)
                left, right = (np.frombuffer(b"".join(part.column(n).to_pylist()), np.uint8).reshape(-1, MINIMA) for n in (2, 3))
                yield part.filter(pa.array((left == right).mean(axis=1) >= least - SLACK)).select(["u", "v"])

    side = lambda name: classes.select(F.col("id").alias(name), F.col("n_shingles").alias(f"n_{name}"), F.col("short").alias(f"short_{name}"))
    both = pairs.join(side("u"), "u").join(side("v"), "v")
    sized = both.where(F.least("n_u", "n_v") >= F.lit(least) * F.greatest("n_u", "n_v"))
    return sized.select("u", "v", "short_u", "short_v").mapInArrow(compare, "u long, v long")


def _sets(scratch: Scratch, docs: DataFrame, ids: DataFrame, words: int) -> DataFrame:
    """The full shingle sets (id, shingles) of the documents listed in ``ids`` (id)."""

    def make(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for doc_id, text in zip(batch.column(0), batch.column(1)):
                yield pa.RecordBatch.from_arrays([pa.array([doc_id.as_py()]), pa.array([shingle_set(text.as_py(), words).tobytes()])], ["id", "shingles"])

    ids = scratch.keep(ids.select(F.col("id").alias("doc_id")).distinct(), "linked")
    if ids.count() <= BROADCAST_IDS:
        ids = F.broadcast(ids)
    rows = docs.select("doc_id", whole_text().alias("text")).join(ids, "doc_id", "left_semi")
    return scratch.keep(rows.mapInArrow(make, "id long, shingles binary").dropDuplicates(["id"]), "shingles")


def _confirmed(scratch: Scratch, docs: DataFrame, pairs: DataFrame, words: int, percent: int) -> DataFrame:
    """Pairs whose full shingle sets overlap by at least ``percent`` of their union."""

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for left, right in zip(batch.column(2), batch.column(3)):
                a, b = (np.frombuffer(x.as_py(), np.uint64) for x in (left, right))
                common = len(np.intersect1d(a, b, assume_unique=True))
                keep.append(100 * common >= percent * (len(a) + len(b) - common))
            yield batch.filter(pa.array(keep, pa.bool_())).select(["u", "v"])

    found = _sets(scratch, docs, pairs.select(F.explode(F.array("u", "v")).alias("id")), words)
    side = lambda name: found.select(F.col("id").alias(name), F.col("shingles").alias(f"shingles_{name}"))
    both = pairs.join(side("u"), "u").join(side("v"), "v")
    return both.select("u", "v", "shingles_u", "shingles_v").mapInArrow(check, "u long, v long")


class Members:
    """Documents that share buckets, as arrays: ids, components, sizes and what is compared."""

    def __init__(self, rows: pa.StructArray):
        self.ids, self.parts, self.sizes = (rows.field(name).to_numpy() for name in ("id", "component", "n_shingles"))
        self.data = rows.field("data").to_pylist()

    def outside(self, component: int) -> list[int]:
        return np.flatnonzero(self.parts != component).tolist()


def alike(inner: Members, outer: Members, family: int, least: float) -> set[int]:
    """Ids with a counterpart in another component whose signature allows a similarity of ``least``.

    Members of ``outer`` outside the component ``family`` are compared with all of ``inner``.
    """
    left, right = (np.frombuffer(b"".join(side.data), np.uint8).reshape(-1, MINIMA) for side in (inner, outer))
    found, others = set(), outer.outside(family)
    step = max(1, 10_000 // len(left))
    for at in range(0, len(others), step):
        some = others[at : at + step]
        near = np.count_nonzero(left[None] == right[some, None], axis=2) >= (least - SLACK) * MINIMA
        near &= outer.parts[some, None] != inner.parts
        near &= np.minimum(outer.sizes[some, None], inner.sizes) >= least * np.maximum(outer.sizes[some, None], inner.sizes)
        found.update(inner.ids[near.any(axis=0)].tolist(), outer.ids[some][near.any(axis=1)].tolist())
    return found


def links_between(inner: Members, outer: Members, family: int, percent: int) -> list[tuple[int, int]]:
    """For each member of ``outer`` outside ``family`` one link, if there is any, to each other component of ``inner``.

    The shingles of all inner documents are sorted once; those of an outer document are then
    looked up together, which gives its overlap with every inner document.
    """
    shingles, owner = np.frombuffer(b"".join(inner.data), np.uint64), np.repeat(np.arange(len(inner.ids)), inner.sizes)
    order = np.argsort(shingles, kind="stable")
    shingles, owner = shingles[order], owner[order]
    links = []
    for n in outer.outside(family):
        own = np.frombuffer(outer.data[n], np.uint64)
        first, last = np.searchsorted(shingles, own), np.searchsorted(shingles, own, side="right")
        counts = last - first
        at = np.repeat(first - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())
        common = np.bincount(owner[at], minlength=len(inner.ids))
        linked = np.flatnonzero((100 * common >= percent * (inner.sizes + len(own) - common)) & (inner.parts != outer.parts[n]))
        _, one_each = np.unique(inner.parts[linked], return_index=True)
        links += [(int(outer.ids[n]), int(inner.ids[m])) for m in linked[one_each]]
    return links


def _compared(members: DataFrame, data: DataFrame, weight: str, limit: int, compare: Callable, schema: str) -> DataFrame:
    """``compare(inner, outer, family)`` for all packs of each family.

    ``members`` has family, id, component and n_shingles, ``data`` what is compared of each id.
    A pack holds about ``limit`` of the column ``weight``, so its size doesn't depend on the family's.
    """
    packs = members.groupBy("family").agg(F.ceil(F.sum(weight) / limit).alias("packs"))
    dealt = members.join(packs, "family").join(data, "id").withColumn("pack", F.pmod(F.xxhash64("id"), F.col("packs")))
    rows = dealt.groupBy("family", "pack").agg(F.collect_list(F.struct("id", "component", "n_shingles", "data")).alias("inner"), F.max(F.col("component") != F.col("family")).alias("mixed"))
    names = [field.split()[0] for field in schema.split(", ")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for family, inner, outer in zip(*batch.columns):
                found = compare(Members(inner.values), Members(outer.values), family.as_py())
                yield pa.RecordBatch.from_arrays([pa.array([x[n] for x in found], pa.int64()) for n in range(len(names))], names)

    outer = rows.where("mixed").select("family", F.col("inner").alias("outer"))
    return rows.select("family", "inner").join(outer, "family").mapInArrow(run, schema)


def _links_between_components(scratch: Scratch, docs: DataFrame, classes: DataFrame, parts: DataFrame, words: int, percent: int) -> DataFrame:
    """Links (u, v) that join components which share a bucket.

    Buckets with the same largest component form a family.  Its members outside that
    component are compared with all members, first by their short signatures.  Full sets are
    read only for those with a likely counterpart, so unrelated documents that share a
    passage cost a few hundred bytes each.
    """
    labelled = classes.join(parts, "id").select("id", "component", "n_shingles", F.explode("buckets").alias("bucket"))
    sizes = labelled.groupBy("bucket", "component").agg(F.count("*").alias("n"))
    mixed = sizes.groupBy("bucket").agg(F.max_by("component", F.struct("n", "component")).alias("family"), F.count("*").alias("kinds"))
    members = labelled.join(mixed.where("kinds > 1"), "bucket").select("family", "id", "component", "n_shingles").distinct()
    members = scratch.keep(members, "members")

    likely = lambda inner, outer, family: [(family, n) for n in alike(inner, outer, family, percent / 100)]
    signed = classes.select("id", F.col("short").alias("data"))
    hopeful = _compared(members.withColumn("one", F.lit(1)), signed, "one", 4096, likely, "family long, id long").distinct()
    left = scratch.keep(members.join(hopeful, ["family", "id"], "left_semi"), "hopeful")

    links = lambda inner, outer, family: links_between(inner, outer, family, percent)
    sets = _sets(scratch, docs, left.select("id"), words).withColumnRenamed("shingles", "data")
    return _compared(left, sets, "n_shingles", 1 << 18, links, "u long, v long")


def near_duplicates(spark: SparkSession, docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Near-duplicate component of each document.

    Documents are linked when the shingles they share are at least ``percent`` of the
    shingles of both.  Returns doc_id, n_shingles, component_id (the smallest doc_id that
    links lead to) and kept (this document stands for its component).  Documents without
    words are linked with nothing.  Documents without doc_id are not linked either and
    stay.  Rows that repeat a doc_id repeat its result.
    """
    with Scratch(spark) as scratch:
        sketches = scratch.keep(_sketches(docs, words), "sketches")
        same_set = sketches.where("digest is not null and doc_id is not null").groupBy("digest")
        named = scratch.keep(same_set.agg(F.min("doc_id").alias("id"), *(F.first(c).alias(c) for c in ("n_shingles", "buckets", "short"))), "classes")
        classes = named.drop("digest")

        bands = classes.select("id", F.explode("buckets").alias("bucket"))
        centre = F.min_by("id", F.xxhash64("id", "bucket"))
        centres = bands.groupBy("bucket").agg(centre.alias("v"), F.count("*").alias("n")).where("n > 1").drop("n")
        pairs = bands.join(centres, "bucket").where("id != v").select(F.least("id", "v").alias("u"), F.greatest("id", "v").alias("v")).distinct()
        first = scratch.keep(_similar_by_signature(pairs, classes, percent / 100), "pairs")
        links = scratch.keep(_confirmed(scratch, docs, first, words, percent), "links")

        nodes = connected_components(spark, links)
        parts = classes.select("id").join(nodes.withColumnRenamed("node", "id"), "id", "left")
        parts = parts.select("id", F.coalesce("component", "id").alias("component"))
        more = _links_between_components(scratch, docs, classes, parts, words, percent)
        nodes = connected_components(spark, links.unionByName(more))

        component = named.select("digest", "id").join(nodes.withColumnRenamed("node", "id"), "id", "left")
        component = component.select("digest", F.coalesce("component", "id").alias("component"))
        result = sketches.select("doc_id", "n_shingles", "digest").join(component, "digest", "left")
        result = result.withColumn("component_id", F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "doc_id")))
        return stored(spark, result.select("doc_id", "n_shingles", "component_id", F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept")), "near-duplicates")


def without_near_duplicates(spark: SparkSession, docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """The rows of ``docs`` that stand for their near-duplicate component, with all columns."""
    dropped = near_duplicates(spark, docs, words, percent).where(~F.col("kept")).select("doc_id").distinct()
    return docs.join(dropped, "doc_id", "left_anti").select(docs.columns)


def document_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate components of all documents on shingles of two words."""
    return near_duplicates(spark, read_corpus_table(spark, folder, "documents"), words=2)
