"""Exact and near deduplication against brute force on small tables."""

from __future__ import annotations

import random
from itertools import combinations

from pyspark.sql import functions as F

from burstguard.llm import near_dedup
from burstguard.llm.components import connected_components
from burstguard.llm.exact_dedup import exact_copies, without_copies
from burstguard.llm.near_dedup import near_duplicates, without_near_duplicates

SCHEMA = "doc_id long, text string, hash string, keep_id string"


def test_exact_copies_with_nulls_ties_and_repeated_rows(spark):
    rows = [(1, "a", "x", None), (5, "a", "y", None), (5, "a", "y", None), (2, None, None, None), (3, "", None, None), (4, "A", None, None), (None, "a", None, None)]
    docs = spark.createDataFrame(rows, SCHEMA)
    found = {(r.doc_id, r.keep_id, r.group_size, r.kept) for r in exact_copies(docs).collect()}
    assert found == {(1, 5, 4, False), (5, 5, 4, True), (None, 5, 4, False), (2, 3, 2, False), (3, 3, 2, True), (4, 4, 1, True)}
    stay = without_copies(docs)
    assert stay.columns == docs.columns
    assert sorted((r.doc_id, r.text) for r in stay.collect()) == [(3, ""), (4, "A"), (5, "a")]


def test_texts_that_share_a_hash_stay_apart(spark):
    docs = spark.createDataFrame([(1, "ab"), (2, "cd"), (3, "ab")], "doc_id long, text string")
    weak = lambda text: F.length(text)
    assert {(r.doc_id, r.keep_id) for r in exact_copies(docs, weak).collect()} == {(1, 3), (3, 3), (2, 2)}
    assert without_copies(docs, weak).count() == 2


def _components(links, nodes):
    parent = {n: n for n in nodes}

    def top(n):
        while parent[n] != n:
            n = parent[n]
        return n

    for a, b in links:
        a, b = top(a), top(b)
        parent[max(a, b)] = min(a, b)
    return {n: top(n) for n in nodes}


def test_components_of_a_chain_a_star_and_loops(spark):
    links = [(n, n + 1) for n in range(20)] + [(100, n) for n in range(101, 140)] + [(7, 7), (50, 49), (49, 50)]
    found = connected_components(spark, spark.createDataFrame(links, "u long, v long"))
    expected = _components(links, {n for link in links for n in link})
    assert {r.node: r.component for r in found.collect()} == expected


def test_near_duplicates_equal_brute_force(spark):
    pick = random.Random(8)
    words = [f"w{n}" for n in range(400)]
    texts = {}
    for family in range(12):
        base = pick.choices(words, k=60)
        for _ in range(pick.choice([1, 2, 9, 40])):
            copy = [pick.choice(words) if pick.random() < 0.05 else w for w in base]
            texts[len(texts) * 3] = " ".join(copy)
    texts |= {1: "", 4: "one", 7: "ONE\n", 10: None, 13: "long " * 30000}
    docs = spark.createDataFrame([(i, t, 0) for i, t in texts.items()], "doc_id long, text string, id int")
    sets = {}
    for doc_id, text in texts.items():
        parts = (text or "").lower().split()
        sets[doc_id] = set(zip(parts, parts[1:])) or {tuple(parts)} - {()}
    links = [(a, b) for a, b in combinations(texts, 2) if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    expected = _components(links, texts)
    found = near_duplicates(spark, docs, words=2).collect()
    assert {r.doc_id: r.component_id for r in found} == expected
    assert {r.doc_id: r.n_shingles for r in found} == {n: len(s) for n, s in sets.items()}
    stay = without_near_duplicates(spark, docs, words=2)
    assert stay.columns == docs.columns
    assert {r.doc_id for r in stay.collect()} == set(expected.values())


def test_near_duplicates_of_an_empty_table(spark):
    assert near_duplicates(spark, spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_unrelated_documents_with_a_common_passage_are_not_read_again(spark, monkeypatch):
    pick = random.Random(3)
    passage = " ".join(pick.choices("abcdefghij", k=150))
    own = lambda: " ".join(f"w{pick.randrange(10**6)}" for _ in range(110))
    texts = [f"{passage} {own()}" for _ in range(600)]
    texts += [f"{texts[0]} and more", f"{texts[1]} and more"]
    read = []
    sets = near_dedup._sets

    def counted(scratch, docs, ids, words):
        read.append(ids.distinct().count())
        return sets(scratch, docs, ids, words)

    monkeypatch.setattr(near_dedup, "_sets", counted)
    found = near_duplicates(spark, spark.createDataFrame([*enumerate(texts)], "doc_id long, text string"), words=2)
    assert {r.doc_id: r.component_id for r in found.where("not kept").collect()} == {600: 0, 601: 1}
    assert sum(read) <= 8


def test_a_chain_across_components_is_found(spark):
    words = [f"w{n}" for n in range(100)]
    texts = [" ".join([*(f"x{m}" for m in range(8 * n)), *words[8 * n :]]) for n in range(6)]
    texts = [t for t in texts for _ in range(3)]
    found = near_duplicates(spark, spark.createDataFrame([*enumerate(texts)], "doc_id long, text string"), words=2)
    assert {r.component_id for r in found.collect()} == {0}
