"""Tokenized corpora as grammar-compressed binary shards with random access.

Each shard covers a range of doc_ids and holds blocks.  A block is the token ids of
consecutive documents, compressed by Re-Pair: frequent neighbouring pairs of symbols
are repeatedly replaced by new symbols (nonterminals), whose rules are stored with the
number of ids each one expands to.  These lengths tell where an id position lies, so
any range of ids can be read without expanding what comes before it.

Blocks are rows of a Parquet folder: Spark's committer then gives files that are
whole, on any store, even when executors are lost.
"""

from __future__ import annotations

import hashlib
import re
import string
import zlib
from array import array
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from burstguard.llm.common import read_corpus_table, tokenizer_bytes, whole_text
from burstguard.llm.merges import RecentWords
from burstguard.session import scratch_path

BLOCK_SCHEMA = (
    "shard int, block int, shard_start long, doc_ids array<long>, n_tokens array<long>, "
    "first_rule long, rules binary, lengths binary, symbols binary"
)
MARKS = string.punctuation.replace("'", "")  # what may follow a word without changing its tokens


def compress(ids: np.ndarray, first_rule: int, least: int = 4) -> tuple[np.ndarray, np.ndarray]:
    """Re-Pair: (rules as pairs of symbols, remaining symbols).

    Symbols from ``first_rule`` on are nonterminals, in the order of their rules.  Of pairs
    that overlap, the one that occurs more often is replaced.  All that can be replaced side by
    side are replaced in one pass, and passes go on until no pair occurs ``least`` times: a
    rule takes the space of three symbols, so rarer pairs save none.

    A pair that has become rare stays rare, so a pass looks only at the places of frequent
    pairs and at those next to new symbols.  Links from symbol to symbol skip what was replaced.
    """
    end = len(ids)
    symbols = np.append(ids.astype(np.int64), -1)
    after, before = np.arange(1, end + 2), np.arange(-1, end)
    gone = np.zeros(end + 1, bool)
    rules, made = [np.empty((0, 2), np.int64)], first_rule
    at = np.arange(end - 1)
    while len(at):
        slot = (symbols[at] * 40503 + symbols[after[at]]) % (4 * len(at) + 1)
        at = at[(np.bincount(slot) >= least)[slot]]  # all frequent pairs and few others
        left, right = symbols[at], symbols[after[at]]
        joined = np.append(False, after[at[:-1]] == at[1:])  # to the place before
        run = np.flatnonzero(~(joined & (left == right) & (np.append(-1, left[:-1]) == left)))
        odd = (np.arange(len(at)) - np.repeat(run, np.diff(run, append=len(at)))) % 2 == 1  # in runs of one symbol
        code, pairs = pd.factorize(left << 32 | right)
        times = np.bincount(code[~odd], minlength=len(pairs))
        rank = np.empty(len(pairs), np.int64)  # 0 is the most frequent pair
        rank[np.argsort(-times, kind="stable")] = np.arange(len(pairs))
        frequent = times[code] >= least
        ranks = np.where(frequent & ~odd, rank[code], len(pairs))
        lower = lambda other: ranks < np.where(other[1], other[0], len(pairs))
        first = lower((np.append(0, ranks[:-1]), joined)) & lower((np.append(ranks[1:], 0), np.append(joined[1:], False)))
        used = np.bincount(code[first], minlength=len(pairs)) >= least
        first &= used[code]
        new = at[first]
        second = after[new]
        symbols[new] = (made - 1 + np.cumsum(used))[code[first]]
        gone[second] = True
        after[new] = after[second]
        before[after[new]] = new
        rules.append(np.stack([pairs[used] >> 32, pairs[used] & 0xFFFFFFFF], axis=1))
        made += int(used.sum())
        near = np.zeros(end + 1, bool)  # the last place is no pair's, and also stands before the first
        near[at[frequent]] = near[new] = near[before[new]] = True
        at = np.flatnonzero(near & ~gone)
        at = at[after[at] < end]
    return np.concatenate(rules), symbols[:-1][~gone[:-1]]


def expansion_lengths(rules: np.ndarray, first_rule: int) -> np.ndarray:
    """Number of ids each nonterminal stands for."""
    lengths = np.ones(len(rules), np.int64)
    done = 0
    while done < len(rules):  # a pass's rules refer to earlier passes only
        deepest = rules[done:].max(axis=1) - first_rule
        late = np.flatnonzero(deepest >= done)
        end = done + int(late[0]) if len(late) else len(rules)
        part = rules[done:end]
        sizes = np.where(part >= first_rule, lengths[np.maximum(part - first_rule, 0)], 1)
        lengths[done:end] = sizes.sum(axis=1)
        done = end
    return lengths


class TokenBlock:
    """A stored block; reads any range of its ids."""

    def __init__(self, first_rule: int, rules: bytes, lengths: bytes, symbols: bytes):
        self.first_rule = first_rule
        self.rules = np.frombuffer(rules, "<u4").astype(np.int64).reshape(-1, 2)
        self.symbols = np.frombuffer(symbols, "<u4").astype(np.int64)
        self.lengths = np.frombuffer(lengths, "<u4").astype(np.int64)
        self.ends = np.cumsum(self._sizes(self.symbols))

    def _sizes(self, symbols: np.ndarray) -> np.ndarray:
        if not len(self.lengths):
            return np.ones(len(symbols), np.int64)
        return np.where(symbols >= self.first_rule, self.lengths[np.maximum(symbols - self.first_rule, 0)], 1)

    def read(self, start: int, stop: int) -> np.ndarray:
        """The ids at positions start to stop - 1, expanding only the symbols that hold them."""
        if start >= stop:
            return np.empty(0, "<u4")
        first, last = np.searchsorted(self.ends, [start, stop - 1], side="right")
        symbols = self.symbols[first : last + 1]
        skipped = int(self.ends[first - 1]) if first else 0
        ids = np.empty(int(self.ends[last]) - skipped, "<u4")
        places = self.ends[first : last + 1] - self._sizes(symbols) - skipped
        while len(symbols):
            inner = symbols >= self.first_rule
            ids[places[~inner]] = symbols[~inner]
            pairs, places = self.rules[symbols[inner] - self.first_rule], places[inner]
            symbols = np.concatenate([pairs[:, 0], pairs[:, 1]])
            places = np.concatenate([places, places + self._sizes(pairs[:, 0])])
        return ids[start - skipped : stop - skipped]


class LibraryEncoder:
    """Ids from the tokenizers library, with repeated words looked up.

    For vocabularies that drop white space: words between spaces are encoded on their own.
    A word is looked up apart from punctuation after it.  Words of Latin letters go straight
    to the library's merge model; how it normalises each letter is asked once.  All others
    take the library's whole path.
    """

    def __init__(self, file: bytes):
        from tokenizers import Tokenizer

        self.library = Tokenizer.from_str(file.decode())
        self.library.no_truncation()
        self.library.no_padding()
        if self.library.encode("a b", add_special_tokens=False).ids != self._ids("a") + self._ids("b"):
            raise ValueError("the vocabulary must drop white space")
        self.size = self.library.get_vocab_size(with_added_tokens=True)
        self._merges = self.library.model
        self._letters = self._latin_letters()
        letters = "".join(map(chr, self._letters))
        self._plain = re.compile(f"([{letters}]+)([{re.escape(MARKS)}]*)").fullmatch if letters else lambda word: None
        self._words = RecentWords(self._word, half=250_000)

    def _latin_letters(self) -> dict[int, str]:
        """Latin letters, each with what the merge model gets to see for it.

        There are none if the vocabulary doesn't encode punctuation after a word apart, or if
        a word with punctuation could hold one of its added tokens.
        """
        normalizer, splitter = self.library.normalizer, self.library.pre_tokenizer
        if not (normalizer and splitter):
            return {}
        pieces = lambda text: [piece for piece, _ in splitter.pre_tokenize_str(normalizer.normalize_str(text))]
        added = [token.content for token in self.library.get_added_tokens_decoder().values()]
        if pieces("ab" + MARKS) != ["ab", MARKS] or not all(re.search(r"[\W_][^\W_]", token) for token in added):
            return {}
        seen = {n: pieces(chr(n)) for n in range(0x250) if chr(n).isalpha()}
        return {n: found[0] for n, found in seen.items() if len(found) == 1}

    def _ids(self, text: str) -> list[int]:
        return self.library.encode(text, add_special_tokens=False).ids

    def _word(self, word: str) -> bytes:
        plain = self._plain(word)
        if not plain:
            ids = self._ids(word)
        elif plain[2]:
            return self._words[plain[1]] + self._words[plain[2]]
        else:
            ids = [token.id for token in self._merges.tokenize(word.translate(self._letters))]
        return array("I", ids).tobytes()

    def encode(self, text: str) -> bytes:
        """Ids as little-endian unsigned 32-bit integers."""
        return b"".join(self._words.of(text.replace("\n", " ").split(" ")))


_encoders: dict[bytes, LibraryEncoder] = {}


def library_encoder(file: bytes) -> LibraryEncoder:
    """The encoder of a tokenizer file, built once per Python process."""
    key = hashlib.md5(file).digest()
    if key not in _encoders:
        _encoders[key] = LibraryEncoder(file)
    return _encoders[key]


def write_token_shards(docs: DataFrame, file: bytes, path: str, end_id: int, block_ids: int = 1_000_000) -> None:
    """Encode whole texts and write them to ``path`` in ascending doc_id order.

    Every document ends with ``end_id``; null and empty texts consist of it alone.
    Repeated rows are written as often as they occur, rows without doc_id first.  A
    block closes at about ``block_ids`` ids; a longer document has a block of its own.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = library_encoder(file)
        end = np.array([end_id], "<u4").tobytes()
        shard = TaskContext.get().partitionId()
        first_rule = max(encoder.size, end_id + 1)
        held: list[bytes] = []
        doc_ids: list[int | None] = []
        counts: list[int] = []
        number = written = 0

        def block() -> pa.RecordBatch:
            rules, symbols = compress(np.frombuffer(b"".join(held), "<u4"), first_rule)
            lengths = expansion_lengths(rules, first_rule)
            binary = [x.astype("<u4").tobytes() for x in (rules, lengths, symbols)]
            row = [shard, number, written, doc_ids, counts, first_rule, *binary]
            kinds = [pa.int32(), pa.int32(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.int64(), *[pa.binary()] * 3]
            names = [part.split()[0] for part in BLOCK_SCHEMA.split(", ")]
            return pa.RecordBatch.from_arrays([pa.array([v], k) for v, k in zip(row, kinds)], names)

        for batch in batches:
            for doc_id, text in zip(batch.column(0), batch.column(1)):
                ids = encoder.encode(text.as_py()) + end
                if counts and sum(counts) + len(ids) // 4 > block_ids:
                    yield block()
                    written += sum(counts)
                    number, held, doc_ids, counts = number + 1, [], [], []
                held.append(ids)
                doc_ids.append(doc_id.as_py())
                counts.append(len(ids) // 4)
        if counts:
            yield block()

    ordered = docs.select("doc_id", whole_text()).repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    ordered.mapInArrow(encode, BLOCK_SCHEMA).write.parquet(path)


def read_token_shards(spark: SparkSession, path: str) -> DataFrame:
    """The blocks with ``start``: the number of ids in all blocks before."""
    blocks = spark.read.schema(BLOCK_SCHEMA).parquet(path)
    # one row per shard: the window and the broadcast hold no more rows than the writing job had tasks
    size = F.aggregate("n_tokens", F.lit(0).cast("long"), lambda a, n: a + n)
    shards = blocks.groupBy("shard").agg(F.sum(size).alias("size"))
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    starts = shards.select("shard", F.coalesce(F.sum("size").over(before), F.lit(0)).alias("before"))
    return blocks.join(F.broadcast(starts), "shard").withColumn("start", F.col("before") + F.col("shard_start")).drop("before")


def stored_documents(blocks: DataFrame) -> DataFrame:
    """Per stored document its first id's position, its length and the checksum of its ids."""

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in (batch.slice(n, 1).to_pylist()[0] for n in range(len(batch))):
                block = TokenBlock(row["first_rule"], row["rules"], row["lengths"], row["symbols"])
                ends = np.cumsum(row["n_tokens"])
                starts = ends - row["n_tokens"]
                ids = block.read(0, int(ends[-1]))
                checks = [zlib.crc32(ids[a:b]) for a, b in zip(starts.tolist(), ends.tolist())]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(row["doc_ids"], pa.int64()), pa.array(starts + row["start"]), pa.array(row["n_tokens"], pa.int64()), pa.array(checks, pa.int64())],
                    ["doc_id", "start", "n_tokens", "ids_crc32"],
                )

    columns = ["doc_ids", "n_tokens", "first_rule", "rules", "lengths", "symbols", "start"]
    return blocks.select(*columns).mapInArrow(decode, "doc_id long, start long, n_tokens long, ids_crc32 long")


def document_token_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Write the whole corpus as token shards and describe each document as read back."""
    path = scratch_path(spark, "token-shards")
    write_token_shards(read_corpus_table(spark, folder, "documents"), tokenizer_bytes("word_bpe_49k.json"), path, end_id=2)
    return stored_documents(read_token_shards(spark, path))
