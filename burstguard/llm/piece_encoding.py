"""SentencePiece encoding and decoding of whole texts with a merge-type prefix table.

For each prefix of a word the table stores the one token that ends the prefix's
encoding.  An Aho-Corasick automaton lists the pieces that end at a position; the
right one is the piece that is compatible with the last token before it (see
``merges``).  Following the table from the end of the word backwards gives its ids.

A text is cut before each run of spaces: no piece continues past the start of such
a run, so the parts are encoded on their own and repeated words are looked up.
Symbols outside the vocabulary become the ids of their UTF-8 bytes.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterable, Iterator
from itertools import chain

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from burstguard.llm.common import read_corpus_table, tokenizer_bytes, whole_text
from burstguard.llm.merges import NEVER, MergeOrder, RecentWords, last_tokens

SPACE = "▁"  # how pieces write a space
NORMAL, UNKNOWN, USER_DEFINED, UNUSED, BYTE = 1, 2, 4, 5, 6  # piece types of the model format


class PieceCodec:
    """Encodes and decodes as the sentencepiece library does with a BPE model file.

    The model must use the identity normalizer, byte fallback and a dummy prefix, and
    no piece may hold a space after another symbol; other models are refused.
    """

    def __init__(self, model: bytes):
        import ahocorasick
        from sentencepiece import sentencepiece_model_pb2

        proto = sentencepiece_model_pb2.ModelProto()
        proto.ParseFromString(model)
        form = proto.normalizer_spec
        plain = form.name == "identity" and form.add_dummy_prefix and not form.remove_extra_whitespaces
        usable = [(i, p) for i, p in enumerate(proto.pieces) if p.type == NORMAL]
        if (
            proto.trainer_spec.model_type != proto.trainer_spec.BPE
            or not plain
            or not proto.trainer_spec.byte_fallback
            or any(p.type in (USER_DEFINED, UNUSED) for p in proto.pieces)
            or any(re.search(f"[^{SPACE}]{SPACE}", p.piece) for _, p in usable)
        ):
            raise ValueError("the model must be BPE with identity normalizer, dummy prefix and byte fallback")
        self._text = {i: p.piece for i, p in usable}
        self._id = {p.piece: i for i, p in usable}
        # lower rank merges first; equal scores keep the order of the ids
        ranked = sorted(usable, key=lambda x: (-x[1].score, x[0]))
        self._rank = {i: n for n, (i, _) in enumerate(ranked)}
        self._byte_ids = [0] * 256
        self._bytes = [b""] * len(proto.pieces)
        for i, p in enumerate(proto.pieces):
            if p.type == BYTE:
                value = int(p.piece[3:5], 16)
                self._byte_ids[value] = i
                self._bytes[i] = bytes([value])
            elif p.type == NORMAL:
                self._bytes[i] = p.piece.replace(SPACE, " ").encode()
            elif p.type == UNKNOWN:
                self._bytes[i] = " ⁇ ".encode()
        parts, born, whole = self._merge_trees()
        self._order = MergeOrder(parts, born, self._join)
        self._automaton = ahocorasick.Automaton()
        for i in whole:
            self._automaton.add_word(self._text[i], (i, len(self._text[i])))
        self._automaton.make_automaton()
        self._words = RecentWords(self._encode_word)

    def _join(self, left: int, right: int) -> int | None:
        merged = self._id.get(self._text[left] + self._text[right])
        return None if merged is None else self._rank[merged]

    def _merge_trees(self) -> tuple[dict, dict, list[int]]:
        """How each piece's own text is merged; pieces that never arise are left out."""
        parts: dict[int, tuple[int, int] | None] = {}
        born: dict[int, int] = {}
        whole = []
        for i, text in self._text.items():
            if len(text) == 1:
                parts[i], born[i] = None, -1
                whole.append(i)
                continue
            symbols, made = [self._id.get(c, -1) for c in text], None
            while len(symbols) > 1 and -1 not in symbols:
                ranks = [self._join(a, b) for a, b in zip(symbols, symbols[1:])]
                best = min((NEVER if r is None else r, n) for n, r in enumerate(ranks))
                if best[0] == NEVER:
                    break
                n = best[1]
                made = (symbols[n], symbols[n + 1])
                symbols[n : n + 2] = [self._id[self._text[made[0]] + self._text[made[1]]]]
            if symbols == [i]:
                parts[i], born[i] = made, self._rank[i]
                whole.append(i)
        return parts, born, whole

    def _encode_part(self, part: str) -> list[int]:
        tokens, sizes = last_tokens(self._automaton.iter(part), self._order, len(part))
        ids: list[int] = []
        end = len(part)
        while end:
            if tokens[end] < 0:
                ids.extend([self._byte_ids[b] for b in reversed(part[end - 1].encode())])
            else:
                ids.append(tokens[end])
            end -= sizes[end]
        ids.reverse()
        return ids

    def _encode_word(self, word: str) -> tuple[tuple[int, ...], str]:
        ids = tuple(self._encode_part(SPACE + word))
        return ids, "".join([f",{i}" for i in ids])

    def encoded_words(self, text: str) -> list[tuple[tuple[int, ...], str]]:
        """Per part of the text its ids, also as text with a comma before each."""
        if not text:
            return []
        words = text.replace(SPACE, " ").split(" ")
        if "" in words:  # a run of spaces belongs to the word after it
            words = re.findall(f"{SPACE}({SPACE}*[^{SPACE}]*)", SPACE + text.replace(" ", SPACE))
        return self._words.of(words)

    def encode(self, text: str) -> list[int]:
        return list(chain.from_iterable([w[0] for w in self.encoded_words(text)]))

    def decode(self, ids: Iterable[int]) -> str:
        """Text of the ids; the space that encoding puts in front is taken off."""
        pieces = self._bytes
        return b"".join([pieces[i] for i in ids]).decode("utf-8", "replace").removeprefix(" ")


_codecs: dict[bytes, PieceCodec] = {}


def piece_codec(model: bytes) -> PieceCodec:
    """The codec of a model file, built once per Python process."""
    key = hashlib.md5(model).digest()
    if key not in _codecs:
        _codecs[key] = PieceCodec(model)
    return _codecs[key]


def encode_pieces(docs: DataFrame, model: bytes) -> DataFrame:
    """Columns doc_id and ids (array of int) for each row of ``docs``; null text has no ids."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = piece_codec(model)
        for batch in batches:
            ids = [codec.encode(text.as_py()) for text in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(ids, pa.list_(pa.int32()))], ["doc_id", "ids"])

    return docs.select("doc_id", whole_text()).mapInArrow(encode, "doc_id long, ids array<int>")


DIGEST_SCHEMA = "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string"


def piece_digests(docs: DataFrame, model: bytes) -> DataFrame:
    """Encode each whole text, decode the ids, and return count and digests of both.

    One row per input row, repeated rows included.  Null and empty texts have no
    ids and the digests of empty text.  Other columns are not read.
    """

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = piece_codec(model)
        for batch in batches:
            counts, id_digests, text_digests = [], [], []
            for text in batch.column(1):
                words = codec.encoded_words(text.as_py())
                ids = list(chain.from_iterable([w[0] for w in words]))
                counts.append(len(ids))
                written = "".join([w[1] for w in words])[1:]
                id_digests.append(hashlib.sha256(written.encode()).hexdigest())
                text_digests.append(hashlib.sha256(codec.decode(ids).encode()).hexdigest())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(counts, pa.int64()), pa.array(id_digests, pa.string()), pa.array(text_digests, pa.string())],
                ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"],
            )

    return docs.select("doc_id", whole_text()).mapInArrow(digest, DIGEST_SCHEMA)


def document_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Token count and round-trip digests of every document with the 32k piece vocabulary."""
    return piece_digests(read_corpus_table(spark, folder, "documents"), tokenizer_bytes("piece_bpe_32k.model"))
