"""Token alignment against a comparison of all token ranges, on small tables."""

from __future__ import annotations

import hashlib
import os
from bisect import bisect_left
from collections import Counter, defaultdict

import pytest
import sentencepiece
from tokenizers import Tokenizer

from burstguard.llm.common import tokenizer_bytes
from burstguard.llm.token_alignment import document_token_alignment, token_alignment

TEXTS = [
    "The quick brown fox, internationalisation!", "the quick  brown\n\nfox", "Größe naïve 日本語 🙂\x00", "<|endoftext|> </s> <0x41>",
    "▁", "x▁y", " ", "", None, "aaaa" * 3000, "the the the the", "the the the the",
]


def _ranges(pieces: list[bytes]) -> list[tuple[int, int]]:
    ends, at = [], 0
    for piece in pieces:
        ends.append((at, at := at + len(piece)))
    return ends


def _brute_force(texts):
    """Figures of each text, by comparing the ranges of all its tokens."""
    folder = os.environ["TOKENIZER_DIR"]
    byte_level = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    byte_level.encode_special_tokens = True
    pieces = sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, "piece_bpe_32k.model"))
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    byte_of = {chr(b): b for b in plain} | {chr(256 + n): b for n, b in enumerate(others)}
    rows, holders = [], Counter()
    for text in texts:
        a = byte_level.encode(" " + (text or ""), add_special_tokens=False).ids
        b = pieces.encode(text or "")
        in_a = [bytes(byte_of[c] for c in byte_level.id_to_token(i)) for i in a]
        in_b = [bytes([int(p[3:5], 16)]) if pieces.is_byte(i) else p.replace("▁", " ").encode() for i in b for p in [pieces.id_to_piece(i)]]
        if not text or not b"".join(in_a) == b"".join(in_b) == f" {text}".encode():
            rows.append(None)
            continue
        in_a, in_b = _ranges(in_a), _ranges(in_b)
        links, first = [], 0
        for n, (start, end) in enumerate(in_a):
            while in_b[first][1] <= start:
                first += 1
            m = first
            while m < len(in_b) and in_b[m][0] < end:
                links.append((a[n], b[m]))
                m += 1
        groups = defaultdict(lambda: ([], []))
        cuts = sorted({end for _, end in in_a} & {end for _, end in in_b})
        for side, ids, ranges in ((0, a, in_a), (1, b, in_b)):
            for token, (_, end) in zip(ids, ranges):
                groups[cuts[bisect_left(cuts, end)]][side].append(str(token))
        written = ";".join("|".join(",".join(x) for x in groups[c]) for c in cuts)
        holders.update(set(links))
        rows.append((len(a), len(b), len(cuts), links, written))
    most = defaultdict(int)
    for (left, _), n in holders.items():
        most[left] = max(most[left], n)
    out = []
    for row in rows:
        if row is None:
            out.append((0, 0, 0, 0, 0, 0, ""))
            continue
        n_a, n_b, n_groups, links, written = row
        best = sum(holders[link] == most[link[0]] for link in links)
        out.append((n_a, n_b, n_groups, len(links), best, sum(holders[link] for link in links), hashlib.sha256(written.encode()).hexdigest()))
    return out


def _rows(found):
    return {r[0]: tuple(r)[1:] for r in found.collect()}


def test_alignment_equals_brute_force(spark, tmp_path):
    table = spark.createDataFrame([(n, t, 0, "x") for n, t in enumerate(TEXTS)], "doc_id long, text string, row int, links string")
    table.repartition(3).write.parquet(str(tmp_path / "documents.parquet"))
    found = _rows(document_token_alignment(spark, str(tmp_path)))
    assert found == dict(enumerate(_brute_force(TEXTS)))
    assert found[4][0] == found[5][0] == 0 < found[6][0]


def test_alignment_of_real_documents(spark, small):
    texts = spark.read.parquet(f"{small}/documents.parquet").select("doc_id", "text").collect()
    want = _brute_force([r.text for r in texts])
    assert _rows(document_token_alignment(spark, small)) == {r.doc_id: row for r, row in zip(texts, want)}


@pytest.mark.parametrize("rows", [[], [(1, None)], [(1, "same"), (1, "same"), (None, "same")]])
def test_alignment_of_odd_tables(spark, rows):
    files = [tokenizer_bytes(name) for name in ("byte_bpe_50k.tiktoken", "piece_bpe_32k.model")]
    found = token_alignment(spark, spark.createDataFrame(rows, "doc_id long, text string"), *files).collect()
    assert len(found) == len(rows)
    assert all(r.count_sum == r.n_links * len(rows) for r in found if r.n_a)
