"""Text quality from supervised subword embeddings.

Words and their character n-grams are hashed to learnt vectors; a document is the average
of its vectors, and a softmax over that average gives the likelihood of each label.
"""

from __future__ import annotations

import operator
import zlib
from collections import Counter
from collections.abc import Iterable, Iterator
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tenderlake.llm import sampling
from tenderlake.llm.batches import slices

BUCKETS, DIM, LABELS = 1 << 16, 16, 2
#: Stands for "the same word again": a word pair that must not depend on the word.
AGAIN = b" again"
#: Words known at a time while scoring.
CACHED_WORDS = 500_000
#: Words of more bytes aren't kept.
LONG = 64


def _runs(marked: bytes) -> list[int]:
    return [zlib.crc32(marked[i : i + 3], 3) % BUCKETS for i in range(len(marked) - 2)]


def word_features(word: bytes) -> list[int]:
    """Buckets of the word itself and of its runs of three bytes, ends marked."""
    return [zlib.crc32(word) % BUCKETS, *_runs(b"<" + word + b">")]


def long_word_features(word: bytes, size: int = 1 << 16) -> Iterator[list[int]]:
    """The same in lists of bounded size: a text without spaces is one word."""
    yield [zlib.crc32(word) % BUCKETS]
    marked = b"<" + word + b">"
    for i in range(0, len(marked) - 2, size):
        yield _runs(marked[i : i + size + 2])


def words(text: bytes | None) -> Iterator[list[bytes]]:
    for part in slices(text):
        yield part.lower().split()


def repeats(found: list[bytes]) -> int:
    """How many words equal the one before."""
    return sum(map(operator.eq, found, found[1:]))


class Classifier:
    """Vectors per bucket and the weights of the labels."""

    def __init__(self, seed: int = 5):
        self.vectors = np.random.default_rng(seed).uniform(-1 / DIM, 1 / DIM, (BUCKETS, DIM)).astype(np.float32)
        self.weights = np.zeros((DIM, LABELS), np.float32)
        self.bias = np.zeros(LABELS, np.float32)

    def fit(self, examples: list[tuple[np.ndarray, np.ndarray, int]], epochs: int, rate: float, seed: int = 5) -> None:
        """Stochastic gradient descent; an example is its buckets, their shares and its label."""
        order, done = np.random.default_rng(seed), 0
        for _ in range(epochs):
            for i in order.permutation(len(examples)):
                at, share, label = examples[i]
                step = rate * (1 - done / (epochs * len(examples)))
                done += 1
                rows = self.vectors[at]
                mean = share @ rows
                p = np.exp(mean @ self.weights + self.bias)
                p /= p.sum()
                p[label] -= 1
                back = self.weights @ p
                self.weights -= step * np.outer(mean, p)
                self.bias -= step * 0.1 * p
                self.vectors[at] = rows - step * np.outer(share, back)


def shares(text: bytes | None) -> tuple[np.ndarray, np.ndarray]:
    """Different buckets of a text and their shares among its features, counted part by part."""
    n = np.zeros(BUCKETS, np.int64)
    for part in words(text):
        n[word_features(AGAIN)] += repeats(part)
        for word, times in Counter(part).items():
            for features in [word_features(word)] if len(word) <= LONG else long_word_features(word):
                np.add.at(n, features, times)
    at = np.flatnonzero(n)
    n = n[at]
    return at, (n / max(1, n.sum())).astype(np.float32)


class Scorer:
    """Scores texts by what each word adds to the labels' weights, computed once per word."""

    def __init__(self, bucket_weight: np.ndarray, bias: float):
        self.bucket_weight, self.bias = bucket_weight, bias
        again = word_features(AGAIN)
        self.again = bucket_weight[again].sum(), len(again)
        self._forget()

    def _forget(self) -> None:
        self.number: dict[bytes, int] = {}
        self.weight, self.count = np.zeros(CACHED_WORDS), np.zeros(CACHED_WORDS)

    def _numbers(self, found: list[bytes]) -> np.ndarray:
        new = [w for w in set(found) if w not in self.number]
        if len(self.number) + len(new) > CACHED_WORDS:
            self._forget()
            new = list(set(found))
        if new:
            first, features = len(self.number), list(map(word_features, new))
            self.number.update(zip(new, range(first, first + len(new))))
            sizes = np.fromiter(map(len, features), np.int64, len(new))
            weights = self.bucket_weight[np.fromiter(chain.from_iterable(features), np.int64, sizes.sum())]
            self.weight[first : first + len(new)] = np.add.reduceat(weights, np.cumsum(sizes) - sizes)
            self.count[first : first + len(new)] = sizes
        return np.fromiter(map(self.number.__getitem__, found), np.int64, len(found))

    def score(self, text: bytes | None) -> float:
        weight = count = 0.0
        for part in words(text):
            n = repeats(part)
            weight += n * self.again[0]
            count += n * self.again[1]
            if max(map(len, part), default=0) > LONG:
                for features in chain.from_iterable(long_word_features(w) for w in part if len(w) > LONG):
                    weight += self.bucket_weight[features].sum(dtype=float)
                    count += len(features)
                part = [w for w in part if len(w) <= LONG]
            for i in range(0, len(part), CACHED_WORDS):
                at = self._numbers(part[i : i + CACHED_WORDS])
                weight += self.weight[at].sum()
                count += self.count[at].sum()
        return float(1 / (1 + np.exp(-(weight / max(1.0, count) + self.bias))))


def train(
    docs: DataFrame, text_col: str = "text", label_col: str = "label", max_docs: int = 6_000, epochs: int = 8, rate: float = 0.5
) -> tuple[np.ndarray, float]:
    """Fit on about ``max_docs`` rows whose label is 0 or 1, chosen by hash, in one task.

    Returns each bucket's weight for label 1 against label 0, and the bias.  Without any
    labelled row all texts will score a half."""
    labelled = docs.filter(F.col(label_col).isin(0, 1))
    sample = sampling.about(labelled.select(F.col(label_col).cast("int").alias("label"), F.col(text_col).alias("text")), max_docs, "text")

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for label, text in zip(batch["label"].to_pylist(), batch["text"], strict=True):
                at, share = shares(text.as_py())
                yield pa.RecordBatch.from_pydict({"label": pa.array([label], pa.int32()), "at": [at.astype("<i4").tobytes()], "share": [share.tobytes()]})

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows: Iterable = (r for b in batches for r in b.to_pylist())
        examples = sorted(((r["at"], r["share"], r["label"]) for r in rows), key=lambda e: (zlib.crc32(e[0]), e))
        model = Classifier()
        model.fit([(np.frombuffer(a, "<i4"), np.frombuffer(s, np.float32), y) for a, s, y in examples], epochs, rate)
        toward = model.weights[:, 1] - model.weights[:, 0]
        yield pa.RecordBatch.from_pydict({"weight": [(model.vectors @ toward).astype("<f4").tobytes()], "bias": [float(model.bias[1] - model.bias[0])]})

    prepared = sample.withColumn("text", F.col("text").cast("binary")).mapInArrow(features, "label int, at binary, share binary")
    fitted = prepared.repartition(1).mapInArrow(fit, "weight binary, bias double").collect()
    if not fitted:
        return np.zeros(BUCKETS, np.float32), 0.0
    return np.frombuffer(fitted[0]["weight"], "<f4"), fitted[0]["bias"]


def score(docs: DataFrame, model: tuple[np.ndarray, float], text_col: str = "text", name: str = "quality") -> DataFrame:
    """Adds ``name``, the likelihood of label 1 (0 to 1), replacing an input column of that name.

    A null, empty or blank text has no features and gets the likelihood of the labels as such.
    Equal texts score alike; an empty table stays empty."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def likelihood(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        scorer = Scorer(*shared.value)
        for batch in texts:
            yield pd.Series([scorer.score(t) for t in batch], dtype="float64")

    return docs.withColumn(name, likelihood(F.col(text_col).cast("binary")))
