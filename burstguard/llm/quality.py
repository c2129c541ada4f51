"""Text quality from random-indexing word vectors and a small neural network.

Each word has a sparse random index vector, found by hashing it.  Its word vector adds the
index vectors of its neighbours in the whole corpus, so words that keep the same company have
similar vectors, also those that no labelled document holds.  Forms of words (case, digits and
signs) have such vectors too, learned from the labelled sample.  A document is the mean of its
words' vectors beside the mean of their forms' vectors: the first tells what it says, the
second how it is written.  A two-layer network scores it, and its probabilities are calibrated
by a temperature.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from operator import eq

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from burstguard.llm.common import read_corpus_table, whole_text
from burstguard.llm.labelled import id_remainder, labelled_sample
from burstguard.llm.scratch import Scratch
from burstguard.llm.merges import RecentWords

SAMPLE_ROWS = 20_000  # labelled documents used at most
SIZE = 128  # of the vectors
INPUTS = 2 * SIZE  # forms, then words
BUCKETS = 1 << 15  # of words; words of one bucket share a vector
SHARES = 64  # parts of the table of word vectors, summed apart
SLICE = 200_000  # words whose neighbours are added at a time
WORD = re.compile(r"[^\W\d_]+")
SPARSE = 6  # entries of an index vector that are not zero
AGAIN = "again"  # form of a word that repeats the one before it


def form(word: str) -> str:
    """The word with runs of capitals, small letters and digits as X, x and 9, repeats once."""
    shape = re.sub(r"[^\W\d_]+", lambda m: "X" if len(m[0]) > 1 and m[0].isupper() else "x", word)
    return re.sub(r"(.)\1+", r"\1", re.sub(r"\d+", "9", shape))


def index_vector(name: str) -> np.ndarray:
    """Sparse vector of 1 and -1 that depends on the name alone."""
    random = np.random.default_rng(xxhash.xxh64_intdigest(name))
    vector = np.zeros(SIZE)
    vector[random.choice(SIZE, SPARSE, replace=False)] = random.choice([-1.0, 1.0], SPARSE)
    return vector


_forms = RecentWords(form)


def form_sequence(text: str) -> tuple[list[str], int]:
    """Forms of all words, and how many words repeat the one before."""
    words = text.split()
    return _forms.of(words), sum(map(eq, words, words[1:]))


def learn_vectors(sample: DataFrame, least: int = 50) -> dict[str, np.ndarray]:
    """Word vectors of the forms that occur ``least`` times or more with a neighbour."""

    def neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter = Counter()
        for batch in batches:
            for text in batch.column(0):
                forms, _ = form_sequence(text.as_py())
                seen.update(zip(forms, forms[1:]))
        pairs = list(seen)
        yield pa.RecordBatch.from_arrays(
            [pa.array([p[0] for p in pairs], pa.string()), pa.array([p[1] for p in pairs], pa.string()), pa.array([seen[p] for p in pairs], pa.int64())], ["a", "b", "n"]
        )

    pairs = sample.select("text").mapInArrow(neighbours, "a string, b string, n long").groupBy("a", "b").agg(F.sum("n").alias("n"))
    context: dict[str, np.ndarray] = {}
    for row in pairs.where(F.col("n") >= least).orderBy("a", "b").collect():
        for one, other in ((row["a"], row["b"]), (row["b"], row["a"])):
            context[one] = context.get(one, np.zeros(SIZE)) + row["n"] * index_vector(other)
    return {name: index_vector(name) + v / (np.linalg.norm(v) or 1) for name, v in context.items()}


_buckets = RecentWords(lambda word: xxhash.xxh64_intdigest(word) % BUCKETS)


def word_buckets(text: str) -> np.ndarray:
    """Buckets of all words of a text, in order."""
    return np.array(_buckets.of(WORD.findall(text.lower())), np.int64)


def sparse_indexes() -> tuple[np.ndarray, np.ndarray]:
    """Where the index vector of each bucket is not zero, and the signs there."""
    random = np.random.default_rng(7)
    step = SIZE // SPARSE
    return random.integers(0, step, (BUCKETS, SPARSE)) + np.arange(SPARSE) * step, random.choice([-1, 1], (BUCKETS, SPARSE))


def learn_words(docs: DataFrame) -> np.ndarray:
    """Word vectors of all buckets, from the neighbours of every word of ``docs``.

    Each task sums up one table of fixed size, and as many tasks run as the cluster has cores,
    so what is shuffled doesn't grow with the corpus.  The sums are whole numbers: their order
    doesn't matter.
    """

    def neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        places, signs = sparse_indexes()
        total = np.zeros(BUCKETS * SIZE, np.int64)

        def add(words: np.ndarray) -> None:
            for start in range(0, len(words) - 1, SLICE):
                part = words[start : start + SLICE + 1]
                for one, other in ((part[:-1], part[1:]), (part[1:], part[:-1])):
                    np.add.at(total, (one[:, None] * SIZE + places[other]).ravel(), signs[other].ravel())

        for batch in batches:
            for text in batch.column(0):
                add(word_buckets(text.as_py()))
        yield pa.RecordBatch.from_arrays([pa.array(range(SHARES), pa.int32()), pa.array([part.tobytes() for part in np.split(total, SHARES)])], ["share", "sums"])

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[int, np.ndarray] = {}
        for batch in batches:
            for share, part in zip(batch.column(0).to_pylist(), batch.column(1)):
                total[share] = total.get(share, 0) + np.frombuffer(part.as_py(), np.int64)
        yield pa.RecordBatch.from_arrays([pa.array(list(total), pa.int32()), pa.array([v.tobytes() for v in total.values()], pa.binary())], ["share", "sums"])

    schema = "share int, sums binary"
    tables = docs.select(whole_text()).coalesce(docs.sparkSession.sparkContext.defaultParallelism).mapInArrow(neighbours, schema)
    parts = {r["share"]: np.frombuffer(r["sums"], np.int64) for r in tables.repartition("share").mapInArrow(sums, schema).toLocalIterator()}
    context = np.concatenate([parts.get(n, np.zeros(BUCKETS * SIZE // SHARES)) for n in range(SHARES)]).reshape(BUCKETS, SIZE)
    places, signs = sparse_indexes()
    vectors = context / np.maximum(np.linalg.norm(context, axis=1, keepdims=True), 1) * SPARSE**0.5
    np.put_along_axis(vectors, places, np.take_along_axis(vectors, places, 1) + signs, 1)
    return vectors.astype(np.float16)


class Vectors:
    """Vectors of the sample's forms and of all words; of a size that every task can hold."""

    def __init__(self, sample: DataFrame, docs: DataFrame):
        self.forms = learn_vectors(sample)
        self.words = learn_words(docs)


class Pooling:
    """Turns texts into the means of their forms' and of their words' vectors."""

    def __init__(self, vectors: Vectors):
        self.vectors = dict(vectors.forms)
        self.words = vectors.words.astype(np.float32)

    def vector(self, name: str) -> np.ndarray:
        found = self.vectors.get(name)
        if found is None:
            found = index_vector(name)
            if len(self.vectors) < 50_000:
                self.vectors[name] = found
        return found

    def pooled(self, text: str) -> np.ndarray:
        forms, repeats = form_sequence(text)
        total = repeats * self.vector(AGAIN)
        for name, count in Counter(forms).items():
            total = total + count * self.vector(name)
        words = word_buckets(text)
        found, counts = np.unique(words, return_counts=True)
        return np.concatenate([total / max(1, len(forms)), counts @ self.words[found] / max(1, len(words))])


class Network:
    """Two layers: tanh units and one output, on standardized inputs."""

    def __init__(self, x: np.ndarray, y: np.ndarray, hidden: int = 24, steps: int = 400, rate: float = 0.01, decay: float = 1e-4):
        random = np.random.default_rng(5)
        self.mean, self.scale = (x.mean(axis=0), x.std(axis=0) + 1e-3) if len(x) else (np.zeros(INPUTS), np.ones(INPUTS))
        self.temperature = 1.0
        self.weights = [random.normal(0, INPUTS**-0.5, (INPUTS, hidden)), np.zeros(hidden), random.normal(0, hidden**-0.5, hidden), np.zeros(1)]
        if not len(x):
            self.weights[2][:] = 0
            return
        check = np.arange(len(x)) % 5 == 0  # a fifth sets the temperature
        if len(x) < 50:
            check[:] = False
        z, t = (x[~check] - self.mean) / self.scale, y[~check]
        first, second = [np.zeros_like(w) for w in self.weights], [np.zeros_like(w) for w in self.weights]
        for step in range(1, steps + 1):
            inner = np.tanh(z @ self.weights[0] + self.weights[1])
            error = (1 / (1 + np.exp(-np.clip(inner @ self.weights[2] + self.weights[3], -30, 30))) - t) / len(t)
            back = error[:, None] * self.weights[2] * (1 - inner**2)
            slopes = [z.T @ back, back.sum(axis=0), inner.T @ error, error.sum(keepdims=True)]
            for n, slope in enumerate(slopes):
                slope = slope + decay * self.weights[n]
                first[n] = 0.9 * first[n] + 0.1 * slope
                second[n] = 0.999 * second[n] + 0.001 * slope**2
                self.weights[n] = self.weights[n] - rate * (first[n] / (1 - 0.9**step)) / (np.sqrt(second[n] / (1 - 0.999**step)) + 1e-8)
        if check.any():
            loss = lambda at: np.logaddexp(0, np.where(y[check] > 0, -1, 1) * self.logits(x[check]) / at).mean()
            self.temperature = min(np.geomspace(0.3, 10, 60), key=loss)

    def logits(self, x: np.ndarray) -> np.ndarray:
        return np.tanh((x - self.mean) / self.scale @ self.weights[0] + self.weights[1]) @ self.weights[2] + self.weights[3]

    def probabilities(self, x: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.logits(x) / self.temperature, -30, 30)))


def _pooled(rows: DataFrame, vectors: Vectors) -> DataFrame:
    def pool(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pooling = Pooling(vectors)
        for batch in batches:
            found = [pooling.pooled(text.as_py()).astype(np.float32).tobytes() for text in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.binary())], ["label", "vector"])

    return rows.select("label", "text").mapInArrow(pool, "label int, vector binary")


def quality_scores(spark: SparkSession, docs: DataFrame, labels: DataFrame, fold=None) -> DataFrame:
    """doc_id and score (0 to 1, higher is better) of each row of ``docs``.

    The network and the forms' vectors are learned from at most SAMPLE_ROWS labelled documents
    for which the condition ``fold`` holds, the words' vectors from all texts.  Null and empty texts are scored as the zero vector; without
    any labels all scores are 0.5.  Repeated rows repeat their result.
    """
    with Scratch(spark) as scratch:
        sample = labelled_sample(scratch, docs, labels, "quality", F.lit(True) if fold is None else fold, SAMPLE_ROWS)
        vectors = Vectors(sample, docs)
        seen = _pooled(sample, vectors).collect()
    inputs = np.frombuffer(b"".join(r["vector"] for r in seen), np.float32).reshape(len(seen), INPUTS)
    network = Network(inputs.astype(float), np.array([r["label"] for r in seen], float))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pooling = Pooling(vectors)
        for batch in batches:
            x = np.array([pooling.pooled(text.as_py()) for text in batch.column(1)]).reshape(len(batch), INPUTS)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(network.probabilities(x))], ["doc_id", "score"])

    return docs.select("doc_id", whole_text()).mapInArrow(score, "doc_id long, score double")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document; a fifth of the ids is held out from learning."""
    docs, labels = (read_corpus_table(spark, folder, name) for name in ("documents", "labels"))
    scores = quality_scores(spark, docs, labels, id_remainder(5) != 0)
    return scores.select("doc_id", (id_remainder(5) == 0).alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))
