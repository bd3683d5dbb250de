"""A factorisation machine that scores the quality of texts.

A text becomes a few hundred features: its words, hashed, and statistics of its
structure, each in a small number of levels. Besides a weight, every feature has
a short vector, and each pair of features adds the product of their vectors, so
the model learns which words and statistics matter together. All pairs are
summed in linear time: half of the square of the sum less the sum of squares.

Training takes a bounded sample of labelled texts; scoring runs over all.
"""

from __future__ import annotations

import zlib
from collections import Counter
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WORD_BUCKETS = 1 << 15
LEVELS = 16
FACTORS = 8
MOST_LABELLED = 8_000
_FEATURES = "struct<at:array<int>,value:array<float>>"
_LETTERS = np.zeros((5, 256), bool)
_LETTERS[0, 65:91] = _LETTERS[1, 97:123] = _LETTERS[2, 48:58] = True
_LETTERS[3, [*b"#$%&*<>|!@^~=_{}[]\\"]] = _LETTERS[4, [*b".,;:?'\""]] = True


def _statistics(text: str, words: list[str], counts: Counter) -> list[float]:
    """Shares from 0 to 1 that describe the structure of a text."""
    data = text.encode("utf-8", "replace")
    upper, lower, digits, signs, stops = _LETTERS @ np.bincount(np.frombuffer(data, np.uint8), minlength=256)
    n, size = max(1, len(words)), max(1, len(data))
    return [upper / max(1, upper + lower), digits / size * 4, min(1, signs / n), min(1, stops / n * 2),
            len(counts) / n, max(counts.values(), default=0) / n, sum(a == b for a, b in zip(words, words[1:])) / n,
            min(1, len(data) / n / 24), min(1, np.log2(n) / 16), min(1, text.count("\n") / n * 8),
            counts["|"] / n, sum(map(str.isupper, words)) / n]


N_STATISTICS = 12
N_FEATURES = WORD_BUCKETS + N_STATISTICS * LEVELS


def features(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """Positions and values of the features of one whole text; words together
    have length 1, each statistic has a 1 at its level. Null texts are empty."""
    text = text or ""
    words = text.split()
    counts = Counter(words)
    at = np.fromiter((zlib.crc32(w.lower().encode("utf-8", "replace")) % WORD_BUCKETS for w in counts), np.int32, len(counts))
    value = np.sqrt(np.fromiter(counts.values(), np.float32, len(counts)) / max(1, len(words)))
    levels = np.minimum(LEVELS - 1, np.ceil(np.sqrt(_statistics(text, words, counts)) * (LEVELS - 1))).astype(np.int32)
    own = WORD_BUCKETS + np.arange(N_STATISTICS, dtype=np.int32) * LEVELS + levels
    return np.concatenate((at, own)), np.concatenate((value, np.ones(N_STATISTICS, np.float32)))


@dataclass
class FactorisationMachine:
    bias: float
    weights: np.ndarray
    factors: np.ndarray

    def _sums(self, at: np.ndarray, value: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """For each text: its margin and the sums of its vectors; and all vectors."""
        vectors = self.factors[at] * value[:, None]
        sums = np.add.reduceat(vectors, starts)
        pairs = ((sums ** 2).sum(1) - np.add.reduceat((vectors ** 2).sum(1), starts)) / 2
        return self.bias + np.add.reduceat(self.weights[at] * value, starts) + pairs, sums, vectors

    def score(self, texts: list[str | None]) -> np.ndarray:
        """The chance of label 1, from 0 to 1."""
        found = [features(t) for t in texts]
        at, value = (np.concatenate(x) for x in zip(*found))
        starts = np.cumsum([0, *(len(a) for a, _ in found[:-1])])
        return 1 / (1 + np.exp(-np.clip(self._sums(at, value, starts)[0], -30, 30)))


def fit(rows: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray, epochs: int = 6, batch: int = 64,
        rate: float = 0.05, decay: float = 1e-4, seed: int = 7) -> FactorisationMachine:
    """Fit by Adagrad on the log loss. Without rows, or with one label only, the
    model gives every text the share of label 1, smoothed."""
    draw = np.random.default_rng(seed)
    share = (labels.sum() + 1) / (len(labels) + 2)
    model = FactorisationMachine(float(np.log(share / (1 - share))), np.zeros(N_FEATURES, np.float32),
                                 np.zeros((N_FEATURES, FACTORS), np.float32))
    if len(set(labels.tolist())) < 2:
        return model
    model.factors = draw.normal(0, 0.02, (N_FEATURES, FACTORS)).astype(np.float32)
    seen_w, seen_v, seen_b = np.full(N_FEATURES, 1e-6, np.float32), np.full((N_FEATURES, FACTORS), 1e-6, np.float32), 1e-6
    for _ in range(epochs):
        order = draw.permutation(len(rows))
        for part in (order[i:i + batch] for i in range(0, len(order), batch)):
            at, value = (np.concatenate(x) for x in zip(*(rows[i] for i in part)))
            sizes = np.array([len(rows[i][0]) for i in part])
            starts = np.concatenate(([0], np.cumsum(sizes)[:-1]))
            margin, sums, vectors = model._sums(at, value, starts)
            slope = (1 / (1 + np.exp(-np.clip(margin, -30, 30))) - labels[part]) / len(part)
            own = np.repeat(slope, sizes) * value
            used, place = np.unique(at, return_inverse=True)
            by_pair = own[:, None] * (np.repeat(sums, sizes, axis=0) - vectors)
            grad_w = np.bincount(place, own, len(used)) + decay * model.weights[used]
            grad_v = np.stack([np.bincount(place, by_pair[:, k], len(used)) for k in range(FACTORS)], 1) + decay * model.factors[used]
            seen_w[used] += grad_w ** 2
            seen_v[used] += grad_v ** 2
            seen_b += slope.sum() ** 2
            model.weights[used] -= rate * grad_w / np.sqrt(seen_w[used])
            model.factors[used] -= rate * grad_v / np.sqrt(seen_v[used])
            model.bias -= float(rate * slope.sum() / np.sqrt(seen_b))
    return model


def trained(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
            label_col: str = "quality", most: int = MOST_LABELLED) -> FactorisationMachine:
    """A model of ``labels`` fitted on at most ``most`` labelled texts, those
    with the smallest hashes of their ids. Null labels and ids are left out; of
    their texts, only features come to the driver."""
    own = (labels.select(F.col(id_col).alias("id"), F.col(label_col).alias("label")).dropna()
           .orderBy(F.xxhash64("id"), "id", "label").limit(most))

    @F.pandas_udf(_FEATURES)
    def extracted(texts: pd.Series) -> pd.DataFrame:
        found = [features(t) for t in texts]
        return pd.DataFrame({"at": [a for a, _ in found], "value": [v for _, v in found]})

    rows = (docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).join(F.broadcast(own), "id")
            .select("id", "label", extracted("text").alias("f")).select("id", "label", "f.at", "f.value").toPandas())
    rows = rows.sort_values("id", kind="stable").head(most)
    return fit([(np.asarray(a, np.int32), np.asarray(v, np.float32)) for a, v in zip(rows["at"], rows["value"])],
               rows["label"].to_numpy(np.float32))


def scored(docs: DataFrame, model: FactorisationMachine, text_col: str = "text", score_col: str = "score") -> DataFrame:
    """``docs`` with the chance that each whole text is good. Null and empty
    texts are scored by their statistics alone; a column of that name is
    replaced."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        texts = [*texts]
        parts = [shared.value.score(texts[i:i + 256]) for i in range(0, len(texts), 256)]
        return pd.Series(np.concatenate(parts) if parts else [], dtype="float64")

    return docs.withColumn(score_col, score(F.col(text_col)))
