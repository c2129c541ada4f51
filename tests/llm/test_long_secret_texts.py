"""Secrets in long texts, against the same rules written with Python's regular expressions.

All secrets in this file are made up for the tests.
"""

from __future__ import annotations

import random
import re

from burstguard.llm.secret_scan import find_secrets, mask_secrets

RULES = [
    (r"""(?ai)(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 6),
    (r"(AKIA[A-Z0-9]+)", 20),
    (r"([0-9a-f]+)", 24),
]
PARTS = ["token", "secret", "api_key", "Password", " ", " ", "   ", ":", "=", " = ", '"', "'", "é", "\n", ", ", "abc", "value99", "a.b", "AKIA", "Q7" * 9, "0f" * 13, "𝔘"]


def _spans(text: str) -> list[tuple[int, int, int]]:
    found = [(m.start(), kind, m.end()) for kind, (rule, least) in enumerate(RULES) for m in re.finditer(rule, text) if len(m[1]) >= least]
    return sorted(found)


def _masked(text: str, spans: list[tuple[int, int, int]]) -> str:
    out, at = [], 0
    for start, _, end in spans:
        if start >= at:
            out += [text[at:start], "[secret]"]
        at = max(at, end)
    return "".join([*out, text[at:]])


def test_long_texts_are_scanned_and_masked_whole(spark):
    pick = random.Random(3)
    texts = ["".join(pick.choices(PARTS, k=pick.choice([400, 3000, 9000]))) for _ in range(40)]
    texts.append("0123456789abcdef" * 2000)  # no place to cut
    texts.append(" ".join("%032x" % pick.getrandbits(128) for _ in range(30_000)))  # many secrets in one text
    docs = spark.createDataFrame([*enumerate(texts)], "doc_id long, text string")
    rows = find_secrets(spark, docs).selectExpr("doc_id", "transform(rules, s -> struct(s.start, s.kind, s.end)) rules", "transform(secrets, s -> struct(s.start, s.kind, s.end)) secrets").collect()
    assert len(rows) == len(texts)
    secrets = {}
    for row in rows:
        assert [tuple(s) for s in row.rules] == _spans(texts[row.doc_id])
        secrets[row.doc_id] = [tuple(s) for s in row.secrets]
    for row in mask_secrets(spark, docs).collect():
        assert row.text == _masked(texts[row.doc_id], secrets[row.doc_id])


def test_empty_tables_repeated_rows_and_clashing_columns(spark):
    schema = "doc_id long, text string, rules string, parts int, strings int"
    assert find_secrets(spark, spark.createDataFrame([], schema)).count() == 0
    assert mask_secrets(spark, spark.createDataFrame([], schema)).count() == 0
    docs = spark.createDataFrame([(1, "token=abcdef12", "r", 5, 6)] * 2 + [(None, "plain", None, None, None)], schema)
    assert sorted(len(r.rules) for r in find_secrets(spark, docs).collect()) == [0, 1, 1]
    clean = mask_secrets(spark, docs)
    assert clean.columns == docs.columns
    assert sorted(map(tuple, clean.where("doc_id = 1").collect())) == [(1, "[secret]", "r", 5, 6)] * 2
