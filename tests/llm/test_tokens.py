"""Tokenizer operators against the libraries whose results they must equal."""

from __future__ import annotations

import hashlib
import os
import random
import zlib
from collections import Counter

import numpy as np
import pytest

from burstguard.llm import piece_encoding, token_counts, token_files
from burstguard.llm.common import tokenizer_bytes

ODD = ["", " ", "a", "  two  spaces ", "line\n\nend\n", "it's we'll !'s '", "naïve ünï 中文 😀 \x00\x1c", "<|endoftext|> x<|endoftext|>", "▁under", "x" * 5000, "word " * 3000]


@pytest.fixture(scope="module")
def texts() -> list[str]:
    pick = random.Random(3)
    parts = ["the", "The", " ", "  ", "\n", "'s", "'re", "12", "é", "...", "\t", "ing", "tion", "=-", "中", "\xa0"]
    return ODD + ["".join(pick.choices(parts, k=pick.randint(1, 60))) for _ in range(400)]


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(n, text, "clash") for n, text in enumerate(texts)] + [(len(texts), None, None), (0, texts[0], "clash")]
    return spark.createDataFrame(rows, "doc_id long, text string, ids string")


def test_pieces_equal_the_library(texts):
    import sentencepiece

    library = sentencepiece.SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    codec = piece_encoding.piece_codec(tokenizer_bytes("piece_bpe_32k.model"))
    for text in texts:
        ids = codec.encode(text)
        assert ids == library.encode(text)
        assert codec.decode(ids) == library.decode(ids)


def test_piece_digests_cover_every_row(docs, texts):
    model = tokenizer_bytes("piece_bpe_32k.model")
    rows = piece_encoding.piece_digests(docs, model).collect()
    assert len(rows) == len(texts) + 2
    codec = piece_encoding.piece_codec(model)
    for row in rows:
        ids = codec.encode(texts[row.doc_id] if row.doc_id < len(texts) else "")
        assert (row.n_tokens, row.ids_sha256) == (len(ids), hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest())


def test_counts_equal_the_library(docs, texts):
    from tokenizers import Tokenizer

    file = tokenizer_bytes("byte_bpe_50k.json")
    library = Tokenizer.from_str(file.decode())
    for row in token_counts.with_token_counts(docs, file).collect():
        text = texts[row.doc_id] if row.doc_id < len(texts) else ""
        assert row.n_tokens == len(library.encode(text, add_special_tokens=False).ids), text[:80]
        assert row.n_bytes == len(text.encode())


def test_shards_round_trip(spark, docs, texts, tmp_path):
    from tokenizers import Tokenizer

    file = tokenizer_bytes("word_bpe_49k.json")
    library = Tokenizer.from_str(file.decode())
    path = str(tmp_path / "shards")
    token_files.write_token_shards(docs, file, path, end_id=2, block_ids=2000)
    rows = token_files.stored_documents(token_files.read_token_shards(spark, path)).orderBy("start").collect()
    assert [r.doc_id for r in rows] == sorted([*range(len(texts) + 1), 0])
    start = 0
    for row in rows:
        text = texts[row.doc_id] if row.doc_id < len(texts) else ""
        ids = np.array([*library.encode(text, add_special_tokens=False).ids, 2], "<u4")
        assert (row.start, row.n_tokens, row.ids_crc32) == (start, len(ids), zlib.crc32(ids))
        start += len(ids)


def test_any_range_of_a_block_can_be_read():
    pick = np.random.default_rng(1)
    ids = np.concatenate([np.tile([1, 2, 3, 4], 200), pick.integers(0, 9, 3000), np.full(101, 7)]).astype("<u4")
    rules, symbols = token_files.compress(ids, first_rule=10, least=3)
    assert len(symbols) < len(ids) / 2
    lengths = token_files.expansion_lengths(rules, 10)
    block = token_files.TokenBlock(10, *(x.astype("<u4").tobytes() for x in (rules, lengths, symbols)))
    for start, stop in [(0, len(ids)), (5, 6), (799, 2801), (len(ids) - 1, len(ids)), (4, 4)]:
        assert (block.read(start, stop) == ids[start:stop]).all()


def test_empty_table(spark, tmp_path):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert piece_encoding.piece_digests(none, tokenizer_bytes("piece_bpe_32k.model")).count() == 0
    token_files.write_token_shards(none, tokenizer_bytes("word_bpe_49k.json"), str(tmp_path / "none"), end_id=2)
    assert token_files.read_token_shards(spark, str(tmp_path / "none")).count() == 0


def test_word_ids_equal_the_library():
    encoder = token_files.LibraryEncoder(tokenizer_bytes("word_bpe_49k.json"))
    letters = [chr(n) for n in range(0x250) if chr(n).isalpha()]
    words = [start + letter + end for letter in letters for start, end in (("", ""), ("Ma", "nE"), ("x", "...$"), ("", "'s"), ("e", "́,"), ("(", ")_"))]
    for text in [*words, " ".join(words), "a<|endoftext|>", "end.<|endoftext|>.", "a b.", "it's. we'll! x.'s"]:
        ids = encoder.library.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(encoder.encode(text), "<u4").tolist() == ids, text[:40]


def test_compression_goes_on_until_no_pair_saves_space():
    pick = np.random.default_rng(8)
    passage = pick.integers(0, 50, 700)
    cases = [[], [5], [5] * 1000, [1, 2, 1] * 30, np.concatenate([passage, pick.integers(0, 50, 99)] * 9), pick.integers(0, 3, 5000)]
    for case in cases:
        ids = np.array(case, "<u4")
        rules, symbols = token_files.compress(ids, first_rule=50)
        lengths = token_files.expansion_lengths(rules, 50)
        block = token_files.TokenBlock(50, *(x.astype("<u4").tobytes() for x in (rules, lengths, symbols)))
        assert (block.read(0, len(ids)) == ids).all()
        assert all((block.read(a, a + 7) == ids[a : a + 7]).all() for a in range(0, len(ids) - 7, 61))
        pairs = Counter((a, b) for a, b in zip(symbols.tolist(), symbols[1:].tolist()) if a != b)
        assert max(pairs.values(), default=0) < 4
        assert len(symbols) + 3 * len(rules) <= len(ids)
