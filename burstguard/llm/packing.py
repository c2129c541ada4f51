"""Best-fit packing of documents into training sequences, with conflicts.

Two documents of one source or of one cluster of copies never share a sequence.  Bins are
kept in the order of their free room and carry a bitmap of the sources and one of the
clusters they hold.  A document goes into the tightest bin that has room and no conflict:
the search starts at the first bin with enough room and moves on until one is compatible.

Room is counted in tokens, so a sequence fits the model whatever the language of its texts.
"""

from __future__ import annotations

import hashlib
from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from burstguard.llm.common import read_corpus_table, tokenizer_bytes, whole_text
from burstguard.llm.components import stored
from burstguard.llm.near_dedup import near_duplicates
from burstguard.llm.token_alignment import ByteTokenizer

CAPACITY = 2048  # tokens of a sequence
PACK_SCHEMA = "bin_id string, doc_id long, part long, start long, size long"


def best_fit(sizes: list[int], sources: list, clusters: list, capacity: int) -> list[int]:
    """Bin number of each item; items are placed in the given order.

    Null sources and clusters conflict with nothing.
    """
    bits: dict = {}
    shared = Counter(clusters)

    def bit(value, kind: int) -> int:
        if value is None or kind and shared[value] == 1:
            return 0
        return bits.setdefault(kind, {}).setdefault(value, 1 << len(bits[kind]))

    bins: list[tuple[int, int]] = []  # (free room, number), rising
    held: list[list[int]] = []  # bitmaps of sources and clusters by number
    out = []
    for size, source, cluster in zip(sizes, sources, clusters):
        of_source, of_cluster = bit(source, 0), bit(cluster, 1)
        at = bisect_left(bins, (size, -1))
        while at < len(bins) and (held[bins[at][1]][0] & of_source or held[bins[at][1]][1] & of_cluster):
            at += 1
        if at < len(bins):
            room, number = bins.pop(at)
        else:
            room, number = capacity, len(held)
            held.append([0, 0])
        held[number][0] |= of_source
        held[number][1] |= of_cluster
        insort(bins, (room - size, number))
        out.append(number)
    return out


class TextCutter:
    """Cuts texts at token borders into parts of up to ``capacity`` tokens."""

    def __init__(self, ranks: bytes, capacity: int):
        self._tokenizer, self._capacity = ByteTokenizer(ranks), capacity

    def _count(self, text: str) -> int:
        return len(self._tokenizer.ids(text))

    def cut(self, text: str) -> list[tuple[int, int, int]]:
        """(start, end, tokens) of each part, in characters; an empty text is one empty part.

        Each part is counted on its own, as its tokens can differ from those in the whole text.
        """
        ids = self._tokenizer.ids(text)
        if len(ids) <= self._capacity:
            return [(0, len(text), len(ids))]
        tokens, parts, start, first = self._tokenizer.tokens, [], 0, 0
        while first < len(ids):
            last = min(len(ids), first + self._capacity)
            while True:
                # a token can end inside a character, which then belongs to the next part
                own = b"".join(map(tokens.__getitem__, ids[first:last])).decode("utf-8", "ignore")
                count = self._count(own)
                whole = last == len(ids) or tokens[ids[last]][0] & 0xC0 != 0x80
                if own and whole and count <= self._capacity or last == first + 1:
                    break
                last -= 1
            if not whole or not own:  # a single character of several tokens
                own = text[start]
                last, spelled = first, 0
                while spelled < len(own.encode()):
                    spelled += len(tokens[ids[last]])
                    last += 1
                count = self._count(own)
            parts.append((start, start + len(own), count))
            start, first = start + len(own), last
        return parts


_cutters: dict[tuple[bytes, int], TextCutter] = {}


def _cutter(ranks: bytes, capacity: int) -> TextCutter:
    """The cutter for a tokenizer file, built once per Python process."""
    key = hashlib.md5(ranks).digest(), capacity
    if key not in _cutters:
        _cutters[key] = TextCutter(ranks, capacity)
    return _cutters[key]


def text_parts(docs: DataFrame, ranks: bytes, capacity: int, texts: bool) -> DataFrame:
    """The parts of each text with their place; ``docs`` has doc_id, source, equal and text."""
    names = ["doc_id", "source", "equal", "part", "start", "size", *["text"] * texts]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cutter = _cutter(ranks, capacity)
        for batch in batches:
            rows, found = [], []
            for n, text in enumerate(batch.column("text").to_pylist()):
                parts = cutter.cut(text)
                rows += [n] * len(parts)
                found += [(part, start, size, text[start:end]) for part, (start, end, size) in enumerate(parts)]
            part, start, size, text = zip(*found) if found else ((),) * 4
            same = batch.take(pa.array(rows, pa.int64()))
            columns = [*(same.column(c) for c in names[:3]), *(pa.array(x, pa.int64()) for x in (part, start, size)), *[pa.array(text, pa.string())] * texts]
            yield pa.RecordBatch.from_arrays(columns, names)

    return docs.mapInArrow(cut, "doc_id long, source string, equal long, part long, start long, size long" + ", text string" * texts)


def pack(docs: DataFrame, ranks: bytes, capacity: int = CAPACITY, rows: int = 4096, texts: bool = False, clusters: DataFrame | None = None) -> DataFrame:
    """Sequences of up to ``capacity`` tokens: bin_id, doc_id, part, start and size.

    Tokens are those of the byte-level BPE file ``ranks``.  Texts longer than a sequence are cut
    into parts at token borders; start says at which character of the text a part begins and size
    how many tokens it has.  With ``texts``, the column text holds the part itself.  Every row of
    ``docs`` is packed whole, repeated rows each on their own but never together; null and
    empty texts take no room.  Copies are documents with the same ``cluster`` in ``clusters``
    (doc_id, cluster; one row per doc_id), or texts of equal content where it has none.

    Parts are dealt at random into groups of about ``rows``, which are packed side by side;
    each group leaves at most a few sequences half empty.
    """
    whole = docs.select(F.col("doc_id").cast("long"), F.col("source").cast("string"), F.xxhash64(whole_text()).alias("equal"), whole_text().alias("text"))
    parts = stored(docs.sparkSession, text_parts(whole, ranks, capacity, texts), "parts")
    groups = max(1, -(-parts.count() // rows))
    known = parts.withColumn("cluster", F.lit(None).cast("long")) if clusters is None else parts.join(clusters, "doc_id", "left")
    dealt = known.withColumn("cluster", F.coalesce("cluster", "equal")).drop("equal").withColumn("group", F.pmod(F.xxhash64("doc_id", "cluster", "part"), F.lit(groups)))
    schema = PACK_SCHEMA + ", text string" * texts

    def place(items: pd.DataFrame) -> pd.DataFrame:
        items = items.sort_values(["size", "doc_id", "part"], ascending=[False, True, True])
        number = best_fit(items["size"].tolist(), items["source"].tolist(), items["cluster"].tolist(), capacity)
        items["bin_id"] = [f"{group}-{n}" for group, n in zip(items["group"], number)]
        return items[[field.split()[0] for field in schema.split(", ")]]

    return dealt.groupBy("group").applyInPandas(place, schema)


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into training sequences of 2048 tokens, near copies apart."""
    docs = read_corpus_table(spark, folder, "documents").select("doc_id", "source", "text")
    groups = near_duplicates(spark, docs, words=2).select("doc_id", F.col("component_id").alias("cluster")).dropDuplicates(["doc_id"])
    return pack(docs, tokenizer_bytes("byte_bpe_50k.tiktoken"), clusters=groups)
