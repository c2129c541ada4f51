"""Secret scan, classifiers, packing and vector search on small tables.

All secrets, insults and junk in this file are made up for the tests.
"""

from __future__ import annotations

import random
import re
import string

import numpy as np

from corpus_pipeline import hide_secrets, pack_sequences
from burstguard.llm.common import tokenizer_bytes
from burstguard.llm.packing import TextCutter, pack, packed_documents
from burstguard.llm.quality import quality_scores
from burstguard.llm.secret_scan import find_secrets, mask_secrets, written
from burstguard.llm.token_alignment import ByteTokenizer
from burstguard.llm.toxicity import Lexicon, learn_lexicon, learn_toxicity, toxicity_scores

ASSIGN = re.compile(r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)


def _rule_spans(text: str) -> str:
    spans = [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[1]) >= 6]
    spans += [(m.start(), 1, m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
    spans += [(m.start(), 2, m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24]
    return ",".join(f"{('assign', 'access', 'hex')[k]}:{a}:{b}" for a, k, b in sorted(spans))


def test_secrets_by_rule_and_by_model(spark):
    pick = random.Random(2)
    texts = ["", "é password:token:abcdefgh", "Token = 'abc-def' x" + "0123456789abcdef" * 2, "AKIA" + "Q7" * 8 + " secret=short", "a password=tok"]
    names = "international configuration quartz jukebox vexing wizard keyboard transaction handler".split()
    texts += [f"see {'%040x' % pick.getrandbits(160)} and {'_'.join(pick.choices(names, k=4))}" for _ in range(300)]
    signs = string.ascii_letters + string.digits
    texts += [f"token={''.join(pick.choices(signs, k=32))}" for _ in range(200)]
    odd = "é key zx9kq2lmp8vtr4wbn6yhc3jd7qs here"
    docs = spark.createDataFrame([*enumerate([*texts, odd]), (999, None)], "doc_id long, text string")
    found = {r[0]: (r[1], r[2]) for r in find_secrets(spark, docs).select("doc_id", written("rules"), written("secrets")).collect()}
    for doc_id, text in enumerate(texts):
        assert found[doc_id] == (_rule_spans(text),) * 2, text
    assert found[len(texts)] == ("", "random:6:33") and found[999] == ("", "")
    clean = {r.doc_id: r.text for r in mask_secrets(spark, docs).collect()}
    assert clean[len(texts)] == "é key [secret] here" and clean[999] is None and clean[4] == texts[4]


def test_random_strings_are_found_however_many_there_are(spark):
    pick = random.Random(9)  # all strings are made up for the test
    names = "international configuration quartz jukebox vexing wizard keyboard transaction handler of user 42".split()
    plain = ["_".join(pick.choices(names, k=5)) for _ in range(2000)]
    keys = ["".join(pick.choices(string.ascii_letters + string.digits, k=36)) for _ in range(20_000)]
    lower = ["".join(pick.choices(string.ascii_lowercase + string.digits, k=36)) for _ in range(2000)]
    ruled = [f"token={''.join(pick.choices(string.ascii_letters + string.digits, k=32))}" for _ in range(200)]
    texts = [*plain, "-" * 40, "2024-01-15-12-30-45-678", *ruled, *keys, *lower]
    found = find_secrets(spark, spark.createDataFrame([*enumerate(texts)], "doc_id long, text string"))
    hits = {r.doc_id for r in found.where("size(secrets) > size(rules)").select("doc_id").collect()}
    first = len(texts) - len(keys) - len(lower)
    assert not [texts[n] for n in hits if n < first]
    assert len(hits) > 0.97 * (len(keys) + len(lower))


def test_lexicon_finds_terms_with_one_error():
    lexicon = Lexicon(["goblin", "troll", "ogre"], frozenset({"droll"}))
    cases = {"Goblin!": 2, "goblins": 2, "gobln": 1, "gobblin": 1, "gomlin": 1, "gmlin": 0, "ogre": 2, "ogr": 0, "droll": 0, "trol,": 1, "": 0}
    assert {word: lexicon.match(word) for word in cases} == cases
    cases = {"g0blins": 1, "gobilns": 1, "ogblin": 1, "gobiln": 1, "gboiln": 0, "you/goblin": 2, "you-g0blins": 1, "a\tgoblin": 2, "dear_troll": 2, "me/droll": 0}
    assert {word: lexicon.match(word) for word in cases} == cases


def test_more_labels_bring_rarer_terms(spark):
    pick = random.Random(12)
    rows = [(n, int(n % 4 == 0), _prose(pick) + (" kobold" if n % 400 == 0 else " goblin" if n % 4 == 0 else "")) for n in range(4000)]
    assert learn_lexicon(spark.createDataFrame(rows, "doc_id long, label int, text string")) == ["goblin", "kobold"]


def _labelled(spark, good, bad, label):
    pick = random.Random(4)
    rows = [(n, (bad if n % 3 == 0 else good)(pick)) for n in range(300)]
    docs = spark.createDataFrame([*rows, (1000, None), (1001, "")], "doc_id long, text string")
    return docs, spark.createDataFrame([(n, int((n % 3 == 0) == (label == "toxic"))) for n in range(150)], f"doc_id long, {label} int")


def _prose(pick):
    return " ".join(pick.choices("walk talk river green stone light under table water paper".split(), k=40))


def test_toxicity_on_unseen_documents(spark):
    bad = lambda pick: " ".join(w if pick.random() < 0.85 else pick.choice(["goblin", "troll"]) for w in _prose(pick).split())
    docs, labels = _labelled(spark, _prose, bad, "toxic")
    scores = {r.doc_id: r.score for r in toxicity_scores(docs, learn_toxicity(spark, docs, labels)).collect()}
    right = [(scores[n] > 0.5) == (n % 3 == 0) for n in range(150, 300)]
    assert len(scores) == 302 and np.mean(right) > 0.95 and max(scores[1000], scores[1001]) < 0.5


def test_quality_on_unseen_documents(spark):
    docs, labels = _labelled(spark, _prose, lambda pick: _prose(pick).upper().replace(" ", "!! "), "quality")
    scores = {r.doc_id: r.score for r in quality_scores(spark, docs, labels).collect()}
    assert len(scores) == 302 and all((scores[n] < 0.5) == (n % 3 == 0) for n in range(150, 300))


def test_quality_tells_texts_apart_by_their_words(spark):
    spam = "cheap pills order casino bonus loan credit offer winner click river stone".split()
    docs, labels = _labelled(spark, _prose, lambda pick: " ".join(pick.choices(spam, k=40)), "quality")
    scores = {r.doc_id: r.score for r in quality_scores(spark, docs, labels).collect()}
    assert np.mean([(scores[n] < 0.5) == (n % 3 == 0) for n in range(150, 300)]) > 0.95


def test_without_labels_scores_are_even(spark):
    docs = spark.createDataFrame([(1, "some text")], "doc_id long, text string")
    none = spark.createDataFrame([], "doc_id long, toxic int, quality int")
    assert toxicity_scores(docs, learn_toxicity(spark, docs, none)).first().score == 0.5
    assert quality_scores(spark, docs, none).first().score == 0.5


def test_packing_keeps_whole_texts_and_conflicts_apart(spark):
    pick, ranks = random.Random(6), tokenizer_bytes("byte_bpe_50k.tiktoken")
    texts = [" a" * pick.randint(0, 250) for _ in range(300)] + ["same"] * 5 + [None, ""]
    rows = [(n, t, f"s{n % 7}" if n % 2 else "hot") for n, t in enumerate(texts)] + [(1, texts[1], None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    packed = pack(docs, ranks, capacity=100, rows=64).toPandas()
    assert packed.groupby("bin_id")["size"].sum().max() <= 100
    lengths = packed.groupby("doc_id")["size"].sum()
    assert all(lengths[n] == (t or "").count("a") * (2 if n == 1 else 1) for n, t in enumerate(texts[:300]))
    packed["source"] = [None if n == 1 else rows[n][2] for n in packed.doc_id]
    assert packed.groupby(["bin_id", "source"]).size().max() == 1
    assert packed[packed.doc_id.between(300, 304)].bin_id.nunique() == 5
    assert pack(docs.limit(0), ranks).count() == 0


def test_parts_fit_their_tokens_in_any_language():
    ranks, pick = tokenizer_bytes("byte_bpe_50k.tiktoken"), random.Random(8)
    count = lambda text: len(ByteTokenizer(ranks).ids(text))
    signs = ["word ", "été ", "日本語", "🙂", "x" * 9, "\n\n ", "Ω", "𒀀"]
    for capacity in (4, 7, 50):
        for text in ["", "🙂" * 30, *("".join(pick.choices(signs, k=120)) for _ in range(8))]:
            parts = TextCutter(ranks, capacity).cut(text)
            assert "".join(text[a:b] for a, b, _ in parts) == text
            assert all(size == count(text[a:b]) <= capacity for a, b, size in parts)


def test_near_copies_never_share_a_sequence(spark, tmp_path):
    base = " ".join(f"w{n}" for n in range(100))
    rows = [(n, f"{base} end{n}", f"s{n}", 0, 0) for n in range(12)]
    spark.createDataFrame(rows, "doc_id long, text string, source string, component_id long, cluster long").write.parquet(str(tmp_path / "documents.parquet"))
    assert packed_documents(spark, str(tmp_path)).select("bin_id").distinct().count() == 12


def test_sequences_hold_the_masked_texts(spark):
    secret = "token=abcdef0123456789"  # made up for the test
    texts = [f"{n} {secret} " + "some words " * n for n in range(40)] + [None]
    docs = spark.createDataFrame([(n, t, f"s{n}") for n, t in enumerate(texts)], "doc_id long, text string, source string")
    clean = hide_secrets(spark, docs, "")
    whole = {}
    for row in pack_sequences(spark, clean, "").orderBy("doc_id", "part").collect():
        whole[row.doc_id] = whole.get(row.doc_id, "") + row.text
    assert whole == {r.doc_id: r.text or "" for r in clean.collect()}
    assert not any("abcdef" in text for text in whole.values())


def test_quality_judges_unseen_words_by_their_company(spark):
    pick = random.Random(6)
    good, spam = ("walk river green stone light table water paper".split(), "cheap pills order casino bonus loan credit winner".split())
    new = {"good": ["meadow", "harbor", "valley", "garden"], "spam": ["jackpot", "voucher", "rebate", "payday"]}
    text = lambda words: " ".join(pick.choices(words, k=40))
    rows = [(n, text(spam if n % 3 == 0 else good)) for n in range(200)]
    rows += [(1000 + n, text(good + new["good"])) for n in range(150)] + [(2000 + n, text(spam + new["spam"])) for n in range(150)]
    rows += [(3000 + n, text(new["good"])) for n in range(20)] + [(4000 + n, text(new["spam"])) for n in range(20)]
    labels = spark.createDataFrame([(n, int(n % 3 != 0)) for n in range(200)], "doc_id long, quality int")
    scores = {r.doc_id: r.score for r in quality_scores(spark, spark.createDataFrame(rows, "doc_id long, text string"), labels).collect()}
    assert np.mean([scores[3000 + n] > 0.5 and scores[4000 + n] < 0.5 for n in range(20)]) > 0.9
