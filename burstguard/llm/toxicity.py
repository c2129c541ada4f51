"""Toxicity scores from a learned lexicon, misspellings included, and the context of each term.

The lexicon is learned from labelled documents: word beginnings that hardly occur in clean
texts.  Every word of a text is matched against it by running a Levenshtein automaton over
the lexicon's trie, so misspelled terms are found too.  A term's context window says
whether it stands in a quotation and how many others surround it, which separates reports
from abuse.  A logistic model turns these figures into a probability.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from burstguard.llm.common import read_corpus_table, whole_text
from burstguard.llm.labelled import id_remainder, labelled_sample
from burstguard.llm.merges import RecentWords
from burstguard.llm.near_dedup import without_near_duplicates
from burstguard.llm.scratch import Scratch

SAMPLE_ROWS = 20_000  # labelled documents used at most for lexicon and model
STEM = 4  # shortest word beginning in the lexicon
LEAST_FUZZY = 5  # terms from this length are also found with one error
WINDOW = 25  # words to each side of a term that make its context
WORD = re.compile(r"[^\W_]+")
QUOTES = "\"“”„«»"


def learn_lexicon(sample: DataFrame, least: int = 5, purity: float = 0.97) -> list[str]:
    """Word beginnings that mark toxic texts, each as long as all its uses allow.

    A beginning counts if ``least`` toxic texts hold it, if ``purity`` of all texts that do
    are toxic, and if so many would not be toxic by chance: of all beginnings tested, less
    than one is expected to pass that way.  More labels thus bring rarer terms.  Exact and near
    copies count once, since they share even their rarest words.  The sample is bounded, and
    so is the list.
    """
    with Scratch(sample.sparkSession) as scratch:
        sample = scratch.keep(without_near_duplicates(sample.sparkSession, sample.dropDuplicates(["text"]), words=2, percent=60), "labelled")
        toxic_share = sample.agg(F.avg("label")).first()[0] or 0.0
        words = F.array_distinct(F.regexp_extract_all(F.lower("text"), F.lit(r"\p{L}{4,}"), F.lit(0)))
        stems = sample.select("doc_id", "label", F.explode(words).alias("word")).select(
            "doc_id", "label", F.explode(F.transform(F.sequence(F.lit(STEM), F.least(F.length("word"), F.lit(12))), lambda n: F.substr("word", F.lit(1), n))).alias("stem")
        )
        seen = stems.distinct().groupBy("stem").agg(F.sum("label").alias("toxic"), F.count("*").alias("texts")).where(F.col("texts") >= least)
        seen = scratch.keep(seen, "stems")
        tested = seen.count()
        pure = seen.where((F.col("toxic") >= least) & (F.col("toxic") >= purity * F.col("texts"))).collect()
    counts = {r["stem"]: r["toxic"] for r in pure if log_chance(r["toxic"], r["texts"], toxic_share) < -np.log(tested)}
    terms = []
    for stem in sorted(counts):
        if stem[:-1] in counts:
            continue  # a shorter beginning covers it
        while longer := next((s for s in counts if len(s) == len(stem) + 1 and s.startswith(stem) and counts[s] >= 0.98 * counts[stem]), None):
            stem = longer
        terms.append(stem)
    return terms


def log_chance(toxic: int, texts: int, share: float) -> float:
    """Upper bound (Chernoff) of the log probability that ``toxic`` of ``texts`` are toxic if ``share`` of all are."""
    if toxic <= share * texts:
        return 0.0
    clean = texts - toxic
    return toxic * np.log(share * texts / toxic) + (clean * np.log((1 - share) * texts / clean) if clean else 0.0)


class Lexicon:
    """Finds terms in words: 2 for a word that begins with a term, 1 for one that begins with a misspelled term.

    A wrong, missing or additional symbol and two swapped neighbours are one error each.

    The Levenshtein automata of all terms run together over the terms' trie.  A state is
    the set of trie nodes that the symbols read so far can stand for, with the errors made
    on the way there and, amid a swap, the symbol that has to follow.  States are compiled when first reached; most words soon come to the
    empty state, from which nothing can match.
    """

    ERRORS = 1

    def __init__(self, terms: list[str], ordinary: frozenset[str] = frozenset()):
        self.ordinary = ordinary  # words near a term that clean texts use
        self.children: list[dict[str, int]] = [{}]
        self.terms: dict[int, str] = {}  # by their last node
        for term in terms:
            node = 0
            for symbol in term:
                if symbol not in self.children[node]:
                    self.children[node][symbol] = len(self.children)
                    self.children.append({})
                node = self.children[node][symbol]
            self.terms[node] = term
        start = self._with_omissions({(0, ""): 0})
        self.states = [frozenset(), start]
        self.numbers = {state: n for n, state in enumerate(self.states)}
        self.moves: dict[tuple[int, str], int] = {}
        self.found = [0, 0]
        self.words = RecentWords(self.match)

    def _with_omissions(self, errors: dict[tuple[int, str], int]) -> frozenset[tuple[tuple[int, str], int]]:
        """Adds the nodes reached by leaving out symbols of a term."""
        todo = list(errors.items())
        while todo:
            (node, due), made = todo.pop()
            if made < self.ERRORS and not due:
                for child in self.children[node].values():
                    if errors.get((child, ""), made + 2) > made + 1:
                        errors[child, ""] = made + 1
                        todo.append(((child, ""), made + 1))
        return frozenset(errors.items())

    def _compile(self, state: int, symbol: str) -> int:
        after: dict[tuple[int, str], int] = {}

        def reach(node: int, made: int, due: str = "") -> None:
            if made <= self.ERRORS and after.get((node, due), made + 1) > made:
                after[node, due] = made

        for (node, due), made in self.states[state]:
            if due:
                if due == symbol:
                    reach(node, made)
                continue
            reach(node, made + 1)  # a symbol too many
            for own, child in self.children[node].items():
                reach(child, made + (own != symbol))
                if symbol in self.children[child]:
                    reach(self.children[child][symbol], made + 1, own)
        target = self._with_omissions(after)
        number = self.numbers.get(target)
        if number is None:
            number = self.numbers[target] = len(self.states)
            self.states.append(target)
            ends = [(made, self.terms[node]) for (node, due), made in target if node in self.terms and not due]
            fuzzy = any(len(term) >= LEAST_FUZZY for _, term in ends)
            self.found.append(2 if any(made == 0 for made, _ in ends) else int(fuzzy))
        self.moves[state, symbol] = number
        return number

    def match(self, word: str) -> int:
        """The best match of the words in a piece of text, or of the whole piece, where a sign can be the error."""
        plain = word.lower().strip(".,;:!?()[]{}*_-'" + QUOTES)
        parts = WORD.findall(plain)
        found = max(map(self._match_part, parts), default=0)
        return found or (self._match_part(plain) if self.ordinary.isdisjoint(parts) else 0)

    def misspelled(self, text: str) -> list[str]:
        """The words of a text that are near a term without beginning with one."""
        words = set(WORD.findall(text.lower()))
        return [word for word in words if self._match_part(word) == 1]

    def _match_part(self, word: str) -> int:
        state, best, moves, found = 1, 0, self.moves, self.found
        for symbol in word:
            after = moves.get((state, symbol))
            state = self._compile(state, symbol) if after is None else after
            if found[state] == 2:
                return 2
            best = best or found[state]
            if not state:
                break
        return 0 if word in self.ordinary else best


def features(text: str, lexicon: Lexicon) -> list[float]:
    """Whether plain speech holds a term, how many, how many are quoted, and the densest context.

    A misspelled term counts half.  A term is quoted when its context opens a quotation
    before it and closes one after it.
    """
    words = text.split()
    places = [(n, kind) for n, kind in enumerate(lexicon.words.of(words)) if kind]
    plain = quoted = densest = 0.0
    certain, first = False, 0
    for i, (n, kind) in enumerate(places):
        while places[first][0] < n - WINDOW:
            first += 1
        before, after = " ".join(words[max(0, n - WINDOW) : n]), " ".join(words[n : n + WINDOW])
        opened = sum(map(before.count, QUOTES)) % 2 == 1 or words[n][:1] in tuple(QUOTES)
        if opened and any(q in after[1:] for q in QUOTES):
            quoted += kind / 2
        else:
            plain += kind / 2
            certain = certain or kind == 2
            densest = max(densest, i - first + 1)
    return [float(certain), *np.log1p([plain, quoted, densest]).tolist()]


def fit_logistic(x: np.ndarray, y: np.ndarray, ridge: float = 1.0, steps: int = 30) -> np.ndarray:
    """Weights of a logistic model, the constant last, by Newton steps."""
    x = np.column_stack([x, np.ones(len(x))])
    weights = np.zeros(x.shape[1])
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        slope = x.T @ (p - y) + ridge * weights
        bend = (x * (p * (1 - p))[:, None]).T @ x + ridge * np.eye(len(weights))
        weights -= np.linalg.solve(bend, slope)
    return weights


@dataclass(frozen=True)
class ToxicityModel:
    """Learned lexicon, ordinary words close to it, and weights; small enough for every task."""

    terms: list[str]
    ordinary: frozenset[str]
    weights: list[float]

    def scorer(self):
        """A function from a text to its probability of being toxic."""
        lexicon, weights = Lexicon(self.terms, self.ordinary), np.array(self.weights)
        return lambda text: float(1 / (1 + np.exp(-(np.dot(features(text, lexicon), weights[:-1]) + weights[-1]))))


def learn_toxicity(spark: SparkSession, docs: DataFrame, labels: DataFrame, fold: Column | None = None) -> ToxicityModel:
    """Learn from at most SAMPLE_ROWS labelled documents for which the condition ``fold`` holds."""
    with Scratch(spark) as scratch:
        sample = labelled_sample(scratch, docs, labels, "toxic", F.lit(True) if fold is None else fold, SAMPLE_ROWS)
        terms = learn_lexicon(sample)

        def near(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            lexicon = Lexicon(terms)
            for batch in batches:
                found = {word for text in batch.column(0) for word in lexicon.misspelled(text.as_py())}
                yield pa.RecordBatch.from_arrays([pa.array(sorted(found), pa.string())], ["word"])

        clean = sample.where("label = 0").select("text").mapInArrow(near, "word string")
        ordinary = frozenset(row["word"] for row in clean.distinct().collect())

        def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            lexicon = Lexicon(terms, ordinary)
            for batch in batches:
                found = [features(text.as_py(), lexicon) for text in batch.column(1)]
                yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.list_(pa.float64()))], ["label", "features"])

        seen = sample.select("label", "text").mapInArrow(measure, "label int, features array<double>").collect()
    x = np.array([row["features"] for row in seen]).reshape(len(seen), 4)
    weights = fit_logistic(x, np.array([row["label"] for row in seen], float))
    return ToxicityModel(terms, ordinary, weights.tolist())


def toxicity_scores(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """doc_id and score (0 to 1, higher is more toxic) of each row of ``docs``.

    Null and empty texts get the score of a text without terms.  A model learned without
    labels scores every text 0.5.  Repeated rows repeat their result.
    """

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scorer = model.scorer()
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array([scorer(t.as_py()) for t in batch.column(1)], pa.float64())], ["doc_id", "score"])

    return docs.select("doc_id", whole_text()).mapInArrow(score, "doc_id long, score double")


def without_toxic(docs: DataFrame, model: ToxicityModel, limit: float = 0.7) -> DataFrame:
    """The rows of ``docs`` that score below ``limit``, with all their columns."""
    place = docs.columns.index("text")

    def select(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scorer = model.scorer()
        for batch in batches:
            yield batch.filter(pa.array([scorer(t.as_py() or "") < limit for t in batch.column(place)], pa.bool_()))

    return docs.mapInArrow(select, docs.schema)


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document; a third of the ids is held out from learning."""
    docs, labels = (read_corpus_table(spark, folder, name) for name in ("documents", "labels"))
    scores = toxicity_scores(docs, learn_toxicity(spark, docs, labels, id_remainder(3) != 1))
    return scores.select("doc_id", (id_remainder(3) == 1).alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))
