"""Line deduplication and ranked word search against plain Python on small tables."""

from __future__ import annotations

import hashlib
import math
import random
import re
from collections import Counter, defaultdict

import pytest

from burstguard.llm.lexical_search import ranked_search
from burstguard.llm.line_dedup import LineRuns, document_lines, hashed_lines, without_repeated_lines
from burstguard.llm.scratch import Scratch

BLANK = " \t\n\x0b\f\r"
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def _kept_lines(rows):
    """(lines, dropped lines, text left) of each doc_id, from a list of all lines."""
    holders = defaultdict(set)
    key = lambda line: line.strip(BLANK).translate(LOWER)
    for doc_id, text in rows:
        for line in (text or "").split("\n"):
            holders[key(line)].add(doc_id)
    out = {}
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        stay = [x for x in lines if len(key(x)) < 10 or min(holders[key(x)]) == doc_id]
        out[doc_id] = (len(lines), len(lines) - len(stay), "\n".join(stay))
    return out


def _texts(pick):
    lines = ["All rights reserved.", "ALL rights RESERVED.\t", "  a line that many share ", "short", "", "ÄÖÜ äöü ÄÖÜ", "äöü äöü äöü", "\x0bÉtudes et notes\r"]
    texts = ["\n".join(pick.choices([*lines, *(f"own line number {pick.randrange(60)}" for _ in range(4))], k=pick.randint(0, 12))) for _ in range(120)]
    return [*texts, None, "", "\n\n", "own line number 1\n" * 3000]


def test_lines_equal_brute_force(spark, tmp_path):
    rows = [(n * 7 % 1000, text) for n, text in enumerate(_texts(random.Random(3)))]
    docs = spark.createDataFrame([(*row, "x", 5) for row in rows], "doc_id long, text string, places string, n int")
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    want = _kept_lines(rows)
    found = without_repeated_lines(spark, docs)
    assert found.columns == [*docs.columns, "n_lines", "n_dropped"]
    assert {r.doc_id: (r.n_lines, r.n_dropped, r.text or "") for r in found.collect()} == want
    digests = {r.doc_id: tuple(r)[1:] for r in document_lines(spark, str(tmp_path)).collect()}
    assert digests == {n: (a, b, hashlib.sha256(c.encode()).hexdigest()) for n, (a, b, c) in want.items()}


def test_lines_of_odd_tables(spark):
    line = "the very same line"
    rows = [(2, line), (2, line), (2, f"x\n{line}"), (None, f"{line}\nand another line"), (None, "and another line"), (9, f"{line}\n{line}")]
    found = sorted((r.doc_id or 99, r.text) for r in without_repeated_lines(spark, spark.createDataFrame(rows, "doc_id long, text string")).collect())
    assert found == [(2, line), (2, line), (2, f"x\n{line}"), (9, ""), (99, "and another line"), (99, "and another line")]
    assert without_repeated_lines(spark, spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_runs_are_merged_and_join_without_a_shuffle(spark):
    with Scratch(spark) as scratch, LineRuns(scratch, runs_per_level=2, buckets=4) as runs:
        for n in range(7):
            docs = spark.createDataFrame([(n, f"a line in all batches\na line of batch {n}\na line of batches {n // 2}")], "doc_id long, text string")
            lines = hashed_lines(docs)
            plan = runs.unseen(lines)._jdf.queryExecution().executedPlan().toString()
            assert plan.count("Exchange hashpartitioning") == 1 and plan.count("SortMergeJoin") == sum(map(len, runs.levels))
            assert runs.add(lines).count() == (n > 0) + n % 2
        assert [len(level) for level in runs.levels] == [1, 1, 1]
        assert sum(spark.table(t).count() for level in runs.levels for t in level) == 1 + 7 + 4


def _ranking(docs, items, k):
    """The k best (doc_id, score) of each item, from the scores of all documents."""
    words = lambda text: [w.translate(LOWER) for w in re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", text or "")]
    held = {doc_id: Counter(words(text)) for doc_id, text in docs}
    count, total = sum(1 for c in held.values() if c), sum(map(Counter.total, held.values()))
    holders = Counter(word for c in held.values() for word in c)
    out = {}
    for item_id, text in items:
        scores = []
        for doc_id, c in held.items():
            length = 10 + 90 * c.total() * count // total
            weight = lambda w: math.floor(1000 * math.log((2 * count + 2) / (2 * holders[w] + 1)))
            score = sum(weight(w) * (10**9 * c[w] // (1000 * c[w] + 8 * length)) for w in set(words(text)))
            scores += [(-score, doc_id)] * (score > 0)
        out[item_id] = [(doc_id, -score) for score, doc_id in sorted(scores)[:k]]
    return out


def _found(result):
    out = defaultdict(list)
    for r in result.orderBy("item_id", "rank").collect():
        out[r.item_id].append((r.doc_id, r.score))
        assert r["rank"] == len(out[r.item_id])
    return dict(out)


@pytest.mark.parametrize("block", [500, 7])
def test_ranking_equals_brute_force(spark, block):
    pick = random.Random(5)
    words = ["the", "The", "of", "Été", "été", "x1", "日本", *(f"w{n}" for n in range(80))]
    text = lambda n: " ,_-\n"[n % 5].join(pick.choices(words, range(len(words), 0, -1), k=n))
    docs = [(n * 3, text(pick.choice([1, 5, 40, 200]))) for n in range(900)] + [(1, None), (4, ""), (7, "?!"), (10, "the " * 50_000)]
    docs += [(5000 + n, "w3 w4 w5 same text") for n in range(30)]
    items = [(n, text(12)) for n in range(15)] + [(20, None), (21, "unknownword"), (22, "w3 w4 w5 same text")]
    table = spark.createDataFrame([(*row, 1) for row in docs], "doc_id long, text string, n int").repartition(5)
    found = _found(ranked_search(spark, table, spark.createDataFrame(items, "item_id long, text string"), block=block))
    assert found == {n: rows for n, rows in _ranking(docs, items, 10).items() if rows}


def test_ranking_of_odd_tables(spark):
    docs = spark.createDataFrame([(1, "red fish"), (None, "red fish"), (2, "blue fish"), (3, "sea")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "red"), (1, "red"), (1, "blue"), (None, "red")], "item_id long, text string")
    assert [doc_id for doc_id, _ in _found(ranked_search(spark, docs, items))[1]] == [2, 1]
    assert ranked_search(spark, docs.limit(0), items).count() == 0
    assert ranked_search(spark, docs, items.limit(0)).count() == 0
