"""Which tokens of two tokenizers cover the same bytes of a text.

Both token sequences of a text spell the same bytes, so every token has a place.  An as-of
join gives each token start the token of the other side that covers it; the two directions
together list every overlapping pair once.  Places where tokens of both sides end cut the
sequences into groups that stand for each other.

How often a pair of ids is linked across the corpus tells which translation of an id is the
usual one.  Those counts grow with the corpus, so they are joined by shuffle.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from burstguard.llm.common import read_corpus_table, tokenizer_bytes, whole_text
from burstguard.llm.components import stored
from burstguard.llm.scratch import Scratch

# how byte-level BPE cuts a text before merging
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
SPACE = "▁"  # how pieces write a space
ID_BITS = 20  # a pair of ids is one number: left id * 2**ID_BITS + right id
SLICE = 1 << 20  # characters aligned at once, unless a single text is longer


class ByteTokenizer:
    """Byte-level BPE given by a file of tokens and ranks; special strings are plain text."""

    def __init__(self, ranks: bytes):
        import tiktoken

        table = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
        encoding = tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=table, special_tokens={})
        self.tokens = [b""] * (max(table.values()) + 1)
        for token, rank in table.items():
            self.tokens[rank] = token

        self.ids = encoding.encode_ordinary

    def encode(self, texts: list[str]) -> list[list[int]]:
        """Ids of each text behind a space."""
        return [self.ids(" " + text) for text in texts]


class PieceTokenizer:
    """A SentencePiece model, which puts a space before each text itself."""

    def __init__(self, model: bytes):
        import sentencepiece

        self._model = sentencepiece.SentencePieceProcessor(model_proto=model)
        pieces = range(self._model.get_piece_size())
        text = self._model.id_to_piece
        self.tokens = [bytes([int(text(i)[3:5], 16)]) if self._model.is_byte(i) else text(i).replace(SPACE, " ").encode() for i in pieces]

    def encode(self, texts: list[str]) -> list[list[int]]:
        return self._model.encode(texts, num_threads=1)


def overlaps(left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Numbers (i, j) of all overlapping tokens, given the sorted starts of both sides.

    Several documents can lie one behind the other: both sides start a token where a document
    starts, so no token is covered by one of another document.
    """
    lefts = pd.DataFrame({"at": left, "i": np.arange(len(left)), "left": left})
    rights = pd.DataFrame({"at": right, "j": np.arange(len(right))})
    forth = pd.merge_asof(lefts[["at", "i"]], rights, on="at")
    back = pd.merge_asof(rights, lefts, on="at")
    back = back[(back["left"] < back["at"]).to_numpy()]  # equal starts are linked already
    return tuple(np.concatenate([forth[n].to_numpy(np.int64), back[n].to_numpy(np.int64)]) for n in ("i", "j"))


class Aligner:
    """Aligns texts under two tokenizers."""

    FIELDS = ["n_a", "n_b", "n_groups", "n_links"]

    def __init__(self, left: ByteTokenizer, right: PieceTokenizer):
        self.sides = (left, right)
        self._sizes = [np.array([len(t) for t in side.tokens], np.int64) for side in self.sides]
        # written ids with the sign that follows: inside a group, or at its end
        ends = ((",", "|"), (",", ";"))
        self._written = [f"{n}{sign}" for side, signs in zip(self.sides, ends) for sign in signs for n in range(len(side.tokens))]

    def _ids(self, texts: list[str]) -> list[tuple[list[int], list[int]]]:
        """Both id sequences of each text; none unless both spell the text behind a space."""
        found = []
        for text, *ids in zip(texts, *(side.encode(texts) for side in self.sides)):
            plain = b" " + text.encode()
            same = text and all(b"".join(map(side.tokens.__getitem__, some)) == plain for side, some in zip(self.sides, ids))
            found.append(tuple(ids) if same else ([], []))
        return found

    def align(self, texts: list[str]) -> dict[str, list | np.ndarray]:
        """Per text the FIELDS and the written groups; over all texts the linked pairs.

        ``text``, ``pair`` and ``times`` list how often each pair of ids is linked in a text.
        """
        ids = self._ids(texts)
        counts = [np.array([len(both[n]) for both in ids]) for n in (0, 1)]
        a, b = (np.fromiter((t for both in ids for t in both[n]), np.int64, counts[n].sum()) for n in (0, 1))
        a_ends, b_ends = np.cumsum(self._sizes[0][a]), np.cumsum(self._sizes[1][b])
        out = {"n_a": counts[0], "n_b": counts[1]}
        owner = np.repeat(np.arange(len(texts)), counts[0])

        at = np.searchsorted(b_ends, a_ends)
        ends = b_ends[at] == a_ends if len(a) else np.zeros(0, bool)
        out["n_groups"] = np.bincount(owner[ends], minlength=len(texts))
        out["groups"] = self._written_groups(a, b, ends, at[ends], counts)

        i, j = overlaps(a_ends - self._sizes[0][a], b_ends - self._sizes[1][b])
        out["n_links"] = np.bincount(owner[i], minlength=len(texts))
        linked, out["times"] = np.unique(owner[i] << 2 * ID_BITS | a[i] << ID_BITS | b[j], return_counts=True)
        out["text"], out["pair"] = linked >> 2 * ID_BITS, linked & (1 << 2 * ID_BITS) - 1
        return out

    def _written_groups(self, a: np.ndarray, b: np.ndarray, ends: np.ndarray, last: np.ndarray, counts: list[np.ndarray]) -> list[str]:
        """The groups of each text as ``a1,a2|b1;a3|b2,b3``.

        ``ends`` marks the tokens of ``a`` that end a group, ``last`` the token of ``b`` that does.
        """
        group = np.cumsum(ends) - ends
        closes = np.zeros(len(b), np.int64)
        closes[last] = 1
        other = np.cumsum(closes) - closes
        codes = np.empty(len(a) + len(b), np.int64)
        codes[np.arange(len(a)) + np.append(0, last + 1)[group]] = a + ends * len(self._sizes[0])
        codes[np.arange(len(b)) + np.flatnonzero(ends)[other] + 1] = b + 2 * len(self._sizes[0]) + closes * len(self._sizes[1])
        written = list(map(self._written.__getitem__, codes.tolist()))
        stops = np.cumsum(counts[0] + counts[1]).tolist()
        return ["".join(written[start:stop])[:-1] for start, stop in zip([0, *stops], stops)]


_aligners: dict[bytes, Aligner] = {}


def _aligner(ranks: bytes, model: bytes) -> Aligner:
    """The aligner of two tokenizer files, built once per Python process."""
    key = hashlib.md5(ranks + model).digest()
    if key not in _aligners:
        _aligners[key] = Aligner(ByteTokenizer(ranks), PieceTokenizer(model))
    return _aligners[key]


def _slices(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """The rows of a batch in order, about SLICE characters at a time."""
    sizes = np.array([len(text) for text in batch.column("text").to_pylist()])
    cuts = np.flatnonzero(np.diff(np.cumsum(sizes) // SLICE)) + 1
    for start, stop in zip([0, *cuts.tolist()], [*cuts.tolist(), len(batch)]):
        yield batch.slice(start, stop - start)


TEXT_SCHEMA = "doc_id long, row long, n_a long, n_b long, n_groups long, n_links long, groups string, links array<struct<pair: long, times: long>>"


def aligned_texts(docs: DataFrame, ranks: bytes, model: bytes, written: Callable[[str], str] = str) -> DataFrame:
    """Each text's groups, figures and linked pairs of ids (TEXT_SCHEMA), one row per input row.

    ``ranks`` is a byte-level BPE file (side a), ``model`` a SentencePiece file (side b).
    Texts that are null or empty, or that one side doesn't spell as they are, have no tokens.
    ``written`` says what to keep of the groups, which take several times the room of the text.
    """

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = _aligner(ranks, model)
        for batch in batches:
            for part in _slices(batch):
                found = aligner.align(part.column("text").to_pylist())
                starts = np.searchsorted(found["text"], np.arange(len(part) + 1)).astype(np.int32)
                pairs = pa.StructArray.from_arrays([pa.array(found["pair"]), pa.array(found["times"], pa.int64())], ["pair", "times"])
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), part.column("row"), *(pa.array(found[f], pa.int64()) for f in Aligner.FIELDS), pa.array(map(written, found["groups"]), pa.string()), pa.ListArray.from_arrays(pa.array(starts), pairs)],
                    ["doc_id", "row", *Aligner.FIELDS, "groups", "links"],
                )

    rows = docs.select(F.col("doc_id").cast("long"), F.monotonically_increasing_id().alias("row"), whole_text().alias("text"))
    return rows.mapInArrow(align, TEXT_SCHEMA)


def pair_counts(links: DataFrame) -> DataFrame:
    """How many rows of ``links`` hold each pair, and whether no other pair of its left id has more."""
    counts = links.groupBy("pair").agg(F.count("*").alias("texts")).withColumn("a", F.shiftright("pair", ID_BITS))
    most = counts.groupBy("a").agg(F.max("texts").alias("most"))
    return counts.join(most, "a").select("pair", "texts", (F.col("texts") == F.col("most")).alias("usual"))


def token_alignment(spark: SparkSession, docs: DataFrame, ranks: bytes, model: bytes, written: Callable[[str], str] = str) -> DataFrame:
    """Alignment of each text, rated by how common its links are in the corpus.

    Adds to the columns of ``aligned_texts`` (without row and links) ``n_best``, the links to an
    id's most common partner, ties included, and ``count_sum``, the number of texts that hold
    each link's pair, summed over the links.  Repeated rows count as texts of their own.
    """
    with Scratch(spark) as scratch:
        texts = scratch.keep(aligned_texts(docs, ranks, model, written), "aligned")
        links = texts.select("row", F.inline("links"))
        rated = links.join(scratch.keep(pair_counts(links), "pairs"), "pair")
        best = F.sum(F.when(F.col("usual"), F.col("times")).otherwise(0))
        sums = rated.groupBy("row").agg(best.alias("n_best"), F.sum(F.col("times") * F.col("texts")).alias("count_sum"))
        result = texts.drop("links").join(sums, "row", "left").drop("row").fillna(0, ["n_best", "count_sum"])
        return stored(spark, result, "alignment")


def document_token_alignment(spark: SparkSession, folder: str) -> DataFrame:
    """How the byte-level and the piece vocabulary cut every document, with a digest of the groups."""
    files = [tokenizer_bytes(name) for name in ("byte_bpe_50k.tiktoken", "piece_bpe_32k.model")]
    digest = lambda groups: groups and hashlib.sha256(groups.encode()).hexdigest()
    found = token_alignment(spark, read_corpus_table(spark, folder, "documents"), *files, digest)
    return found.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", F.col("groups").alias("groups_sha256"))
