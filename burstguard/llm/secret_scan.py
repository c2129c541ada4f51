"""Finding secrets in texts with rules and character Markov models, all in Spark SQL functions.

Three rules find assignments, access keys and long hex strings.  Other long strings are
judged by two Markov models of neighbouring characters: one of random strings, learned
from what the rules found, and one of ordinary strings, learned from the corpus's words, long
strings made of them and long strings without letters.  Other long strings teach neither
model, so secrets stay unusual however many there are.  A string is reported when the first
model explains it far better than the second.

Texts are scanned in segments of some thousand characters, cut where no secret can lie, so
the work on a text grows with its length and not with the square of what it holds.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from burstguard.llm.common import read_corpus_table, whole_text
from burstguard.llm.components import stored
from burstguard.llm.scratch import Scratch

RULES = {
    "assign": r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
    "access": r"AKIA[A-Z0-9]{16,}",
    "hex": r"[0-9a-f]{24,}",
}
SHORTEST_VALUE = 6  # of an assignment
LONG_STRING = r"[A-Za-z0-9+/_-]{20,}"
ALPHABET = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_-"
WORD = r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])"  # in running text and in identifiers of any style
RARE = 0.1  # count given to pairs that ordinary strings never showed
LEAST_RATIO = 12.0  # log-likelihood ratio from which a string counts as random
SPAN = "array<struct<start:long,kind:int,end:long,value:string>>"
# 2,000 characters and more up to a sign that no secret holds, or to a space between two words
SEGMENT = r"""(?s).{2000}.*?(?:[^A-Za-z0-9+/_.=:"'\x20-]|[A-Za-z0-9]\x20(?=[A-Za-z0-9])|\z)|.+"""


def segments(text: Column) -> Column:
    """The text in pieces (text, at) that no match crosses; ``at`` is a piece's place in code points."""

    def add(state: Column, piece: Column) -> Column:
        part = F.struct(piece.alias("text"), state["at"].alias("at"))
        return F.struct((state["at"] + F.length(piece)).alias("at"), F.concat(state["parts"], F.array(part)).alias("parts"))

    empty = F.struct(F.lit(0).cast("long").alias("at"), F.array().cast("array<struct<text:string,at:long>>").alias("parts"))
    return F.aggregate(F.regexp_extract_all(text, F.lit(SEGMENT), F.lit(0)), empty, add)["parts"]


def matches(text: Column, at: Column, pattern: str, kind: int) -> Column:
    """All matches of a pattern from the left, with their places in code points, counted from ``at``.

    Spark has no function for the places, so they are summed up from the lengths of the
    matches and of the text between them.
    """
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    pieces = F.arrays_zip(F.slice(F.split(text, pattern, -1), 1, F.size(found)).alias("gap"), found.alias("found"))

    def add(state: Column, piece: Column) -> Column:
        start = state["at"] + F.length(piece["gap"])
        end = start + F.length(piece["found"])
        span = F.struct(start.cast("long").alias("start"), F.lit(kind).alias("kind"), end.cast("long").alias("end"), piece["found"].alias("value"))
        return F.struct(end.cast("long").alias("at"), F.concat(state["spans"], F.array(span)).alias("spans"))

    empty = F.struct(at.alias("at"), F.array().cast(SPAN).alias("spans"))
    return F.when(text.rlike(pattern), F.aggregate(pieces, empty, add)["spans"]).otherwise(F.array().cast(SPAN))


def _rule_spans(text: Column, at: Column) -> Column:
    """What the rules find in a segment, in order."""
    assign, access, hexes = (matches(text, at, pattern, n) for n, pattern in enumerate(RULES.values()))
    value = lambda span: F.regexp_extract(span["value"], RULES["assign"], 2)
    named = F.transform(F.filter(assign, lambda s: F.length(value(s)) >= SHORTEST_VALUE), lambda s: s.withField("value", value(s)))
    return F.array_sort(F.concat(named, access, hexes))


def _other_strings(part: Column) -> Column:
    """Long strings of a segment that touch none of its ``rules``."""
    apart = lambda s: ~F.exists(part["rules"], lambda r: (r["start"] < s["end"]) & (s["start"] < r["end"]))
    return F.filter(matches(part["text"], part["at"], LONG_STRING, len(RULES)), apart)


def _scanned(text: Column) -> Column:
    """The segments of a text with ``rules`` (spans of the rules) and ``strings`` (other long strings)."""
    ruled = F.transform(segments(text), lambda part: part.withField("rules", _rule_spans(part["text"], part["at"])))
    return F.transform(ruled, lambda part: part.withField("strings", _other_strings(part)))


def _candidates(rows: DataFrame) -> DataFrame:
    """The rows with ``rules`` and ``strings`` of their whole ``text`` in place of the text."""
    each = lambda name: F.flatten(F.transform("parts", lambda part: part[name])).alias(name)
    kept = [name for name in rows.columns if name != "text"]
    return rows.select(*kept, _scanned(F.col("text")).alias("parts")).select(*kept, each("rules"), each("strings"))


def _place(char: Column) -> Column:
    """Number of a character in the alphabet from 1, 0 for any other."""
    return F.instr(F.lit(ALPHABET), char)


def frequent_words(scratch: Scratch, texts: DataFrame, least: int = 5, excess: int = 20) -> DataFrame:
    """Words in ``least`` texts or more that are no chance sequences of letters.

    Pieces of random strings look like words too.  In a large corpus each short one is in
    many texts, so a word must also occur ``excess`` times as often as if all words of its
    length were drawn at random.
    """
    # longer ones are long strings themselves, which may be secrets
    words = F.array_distinct(F.transform(F.regexp_extract_all("text", F.lit(WORD), F.lit(0)), F.lower))
    short = F.filter(words, lambda w: F.length(w).between(2, 19))
    seen = texts.select(F.explode(short).alias("word")).groupBy("word").agg(F.count("*").alias("texts")).where(F.col("texts") >= least)
    seen = scratch.keep(seen, "words")
    sums = {r["size"]: r["texts"] for r in seen.groupBy(F.length("word").alias("size")).agg(F.sum("texts").alias("texts")).collect()}
    bars = F.lit([excess * sums.get(size, 0) / 26.0**size for size in range(20)])
    return seen.where(F.col("texts") >= F.get(bars, F.length("word"))).select("word")


def ordinary_strings(strings: DataFrame, words: DataFrame) -> DataFrame:
    """Those of the distinct ``strings`` (value) that can't be random.

    They have no letters, or consist of known words, signs and short numbers, with words of
    four letters or more making up half of them.
    """
    parts = strings.where(~F.col("value").rlike("[0-9]{5}")).select("value", F.explode(F.regexp_extract_all("value", F.lit(WORD), F.lit(0))).alias("part"))
    known = parts.join(words, F.lower("part") == F.col("word"), "left")
    long = F.when(F.length("word") >= 4, F.length("word")).otherwise(0)
    strange = F.col("word").isNull() & (F.length("part") > 1)
    made = known.groupBy("value").agg(F.sum(long).alias("long"), F.max(strange).alias("strange"))
    return made.where(~F.col("strange") & (2 * F.col("long") >= F.length("value"))).select("value").unionByName(strings.where(~F.col("value").rlike("[A-Za-z]")))


def markov_ratios(scratch: Scratch, found: DataFrame, texts: DataFrame) -> list[float]:
    """Log-likelihood ratio of each pair of neighbouring characters, random against ordinary.

    Random strings are those of the rules in ``found``; ordinary ones are the words
    of ``texts`` and the strings in ``found`` that are known to be ordinary.  Random strings
    can come from any alphabet, so their model gives half its weight to all characters alike.
    Where nothing was seen, both models are uniform.  The table has one entry per pair of the
    alphabet.
    """
    size = len(ALPHABET) + 1
    values = lambda spans: found.select(F.explode(spans).alias("s")).select("s.value").distinct()
    words = scratch.keep(frequent_words(scratch, texts), "words")
    ordinary = ordinary_strings(values("strings"), words).unionByName(words.select(F.col("word").alias("value")))
    texts = values("rules").withColumn("random", F.lit(True)).unionByName(ordinary.withColumn("random", F.lit(False)))
    at = texts.where(F.length("value") > 1).select("random", "value", F.explode(F.sequence(F.lit(1), F.length("value") - 1)).alias("n"))
    pair = _place(F.substring("value", F.col("n"), 1)) * size + _place(F.substring("value", F.col("n") + 1, 1))
    seen = {(r["random"], r["pair"]): r["count"] for r in at.select("random", pair.alias("pair")).groupBy("random", "pair").count().collect()}
    ratios = []
    for first in range(size):
        random, ordinary = ([seen.get((kind, first * size + second), 0) for second in range(size)] for kind in (True, False))
        for second in range(size):
            by_chance = (0.5 + 0.5 * random[second] / sum(random) * size if any(random) else 1) / size
            by_habit = (ordinary[second] + RARE) / (sum(ordinary) + RARE * size)
            ratios.append(math.log(by_chance / by_habit))
    return ratios


def log_ratio(text: Column, ratios: list[float]) -> Column:
    """Sum of the ratios of a string's neighbouring characters."""
    size, table = len(ALPHABET) + 1, F.lit(ratios)
    places = F.transform(F.split(text, ""), _place)
    step = lambda s, p: F.struct(p.alias("last"), (s["sum"] + F.when(s["last"] >= 0, F.get(table, s["last"] * size + p)).otherwise(0.0)).alias("sum"))
    return F.aggregate(places, F.struct(F.lit(-1).alias("last"), F.lit(0.0).alias("sum")), step)["sum"]


def find_secrets(spark: SparkSession, docs: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Rows of ``docs`` (doc_id and the columns in ``keep``) with ``rules`` and ``secrets``.

    Both are arrays of spans (start, kind, end, value) in order of start and kind, in code
    points: ``rules`` holds those of the rules, ``secrets`` also the random strings, whose
    kind comes last.  Null and empty texts have none; repeated rows repeat their result.
    """
    found = stored(spark, _candidates(docs.select("doc_id", *keep, whole_text().alias("text"))), "secrets")
    with Scratch(spark) as scratch:
        ratios = markov_ratios(scratch, found, docs.select("text"))
    random = F.filter("strings", lambda s: log_ratio(s["value"], ratios) >= LEAST_RATIO)
    return found.withColumn("secrets", F.array_sort(F.concat("rules", random))).drop("strings")


def written(spans: str) -> Column:
    """Spans as text: kind:start:end, joined by commas."""
    kinds = F.lit([*RULES, "random"])
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(kinds, s["kind"]), s["start"], s["end"])), ",")


def masked(text: Column, at: Column, spans: Column, mask: str = "[secret]") -> Column:
    """A segment from ``at`` on with each span replaced by ``mask``; overlapping spans become one."""

    def add(state: Column, span: Column) -> Column:
        plain = F.substr(text, (state["at"] - at + 1).cast("int"), (span["start"] - state["at"]).cast("int"))
        part = F.when(span["start"] >= state["at"], F.concat(plain, F.lit(mask))).otherwise("")
        return F.struct(F.greatest(state["at"], span["end"]).alias("at"), F.concat(state["out"], part).alias("out"))

    start = F.struct(at.alias("at"), F.lit("").alias("out"))
    finish = lambda s: F.concat(s["out"], F.substr(text, (s["at"] - at + 1).cast("int")))
    return F.when(F.size(spans) > 0, F.aggregate(spans, start, add, finish)).otherwise(text)


def mask_secrets(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """``docs`` with all secrets in their texts masked; rows and columns stay as they are.

    The models are learned from all texts first; the texts are then scanned once more,
    so no text has to be shuffled to meet its spans.
    """
    with Scratch(spark) as scratch:
        found = scratch.keep(_candidates(docs.select(whole_text().alias("text"))), "secrets")
        ratios = markov_ratios(scratch, found, docs.select("text"))
    random = lambda part: F.filter(part["strings"], lambda s: log_ratio(s["value"], ratios) >= LEAST_RATIO)
    spanned = F.transform(_scanned(whole_text()), lambda part: part.withField("rules", F.array_sort(F.concat(part["rules"], random(part)))))
    clean = F.array_join(F.transform(spanned, lambda part: masked(part["text"], part["at"], part["rules"])), "")
    return docs.withColumn("text", F.when(F.col("text").isNotNull(), clean))


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets of every document: counts and digest of the rules' spans, and all spans."""
    found = find_secrets(spark, read_corpus_table(spark, folder, "documents"))
    count = lambda kind: F.size(F.filter("rules", lambda s: s["kind"] == kind)).cast("long")
    return found.select(
        "doc_id",
        *(count(n).alias(f"n_{kind}") for n, kind in enumerate(RULES)),
        F.sha2(written("rules"), 256).alias("base_sha256"),
        written("secrets").alias("spans"),
    )
