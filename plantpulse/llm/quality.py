"""Document quality by pairwise ranking.

A Bradley-Terry model learns document scores from preference pairs (a good document before a bad one) by
logistic loss on the difference of their features. A quantile of the scores then separates
documents to keep from the rest.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .frames import pieces

#: What a byte is, for the rates at which kinds follow each other.
_KINDS = ["other", "space", "lower", "upper", "digit", "beyond ASCII"]
_KIND = np.array([1 if b in (9, 10, 13, 32) else 2 if 97 <= b <= 122 else 3 if 65 <= b <= 90 else 4 if 48 <= b <= 57 else 5 if b > 127 else 0 for b in range(256)])
N_FEATURES = 128 + len(_KINDS) ** 2 + 3


def features(texts: pa.Array) -> np.ndarray:
    """A row for each text, from all of its bytes: square roots of the shares of the ASCII
    characters and of the steps between kinds of character, the logarithm of the length, and how far characters and
    repeated lines are from even. A null or empty text has zeros."""
    out = np.zeros((len(texts), N_FEATURES))
    for first, data, offsets in pieces(texts):
        length = np.diff(offsets)
        n = len(length)
        text = np.repeat(np.arange(n), length)
        count = np.bincount(text * 256 + data, minlength=n * 256).reshape(n, 256)
        share = count / np.maximum(length, 1)[:, None]
        kind = _KIND[data]
        same = text[1:] == text[:-1]
        steps = np.bincount((text[1:] * 36 + kind[:-1] * 6 + kind[1:])[same], minlength=n * 36).reshape(n, 36) / np.maximum(length - 1, 1)[:, None]
        entropy = -(share * np.log2(np.where(share > 0, share, 1))).sum(1)
        rows = slice(first, first + n)
        out[rows, :128] = np.sqrt(share[:, :128])
        out[rows, 128:164] = np.sqrt(steps)
        out[rows, 164] = np.log1p(length) / 10
        out[rows, 165] = entropy / 8
        out[rows, 166] = (count[:, 10] + 1) / (length / 100 + 1)
    return out


@dataclass
class Ranker:
    """``weights`` score the standardised features; ``threshold`` is the score between bad and good."""

    centre: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    threshold: float

    def scores(self, rows: np.ndarray) -> np.ndarray:
        """From 0 to 1; 0.5 at the threshold."""
        worth = (rows - self.centre) / self.scale @ self.weights - self.threshold
        return 1 / (1 + np.exp(-np.clip(worth, -500, 500)))


def fit(rows: np.ndarray, good: np.ndarray, pairs: int = 40_000, epochs: int = 60, seed: int = 3) -> Ranker:
    """Learns from random pairs of one good and one bad row; the threshold is the quantile of all scores at
    the share of bad rows. With only one kind of row every document scores on its side of 0.5; without rows all score 0.5."""
    centre = rows.mean(0) if len(rows) else np.zeros(N_FEATURES)
    scale = (rows.std(0) if len(rows) else np.ones(N_FEATURES)) + 0.02
    weights, x = np.zeros(N_FEATURES), (rows - centre) / scale
    if good.all() or not good.any():
        return Ranker(centre, scale, weights, 0.0 if not len(good) else -1.0 if good[0] else 1.0)
    rng = np.random.default_rng(seed)
    difference = x[rng.choice(np.flatnonzero(good), pairs)] - x[rng.choice(np.flatnonzero(~good), pairs)]
    speed = np.zeros_like(weights)
    for _ in range(epochs):
        for part in np.array_split(difference, 40):
            surprise = 1 / (1 + np.exp(np.clip(part @ weights, -500, 500)))
            speed = 0.9 * speed + 0.02 * (surprise @ part / len(part) - 1e-3 * weights)
            weights = weights + speed
    return Ranker(centre, scale, weights, float(np.quantile(x @ weights, 1 - good.mean())))


def train(docs: DataFrame, labels: DataFrame, doc_id: str = "doc_id", text: str = "text", label: str = "quality", rows: int = 8000) -> Ranker:
    """A ranker learned from about ``rows`` labelled documents at most, chosen by a hash of the id.
    Null labels and labels without a document are left out."""
    usable = labels.select(F.col(doc_id).alias("label_id"), (F.col(label) == 1).alias("good")).where("label_id is not null and good is not null")
    share = min(1.0, rows / max(1, usable.count()))
    chosen = usable.where(F.pmod(F.xxhash64("label_id"), F.lit(1_000_003)) < share * 1_000_003).limit(2 * rows)
    sample = (docs.select(F.col(doc_id).alias("label_id"), F.col(text).alias("text")).join(F.broadcast(chosen), "label_id")
              .select("label_id", "good", _features("text")).limit(4 * rows).toPandas().sort_values("label_id"))
    return fit(np.array(sample["features"].tolist(), float).reshape(-1, N_FEATURES), sample["good"].to_numpy(bool))


def _features(text: str) -> Column:
    @F.arrow_udf("array<double>")
    def computed(texts: pa.Array) -> pa.Array:
        found = features(texts)
        return pa.ListArray.from_arrays(pa.array(np.arange(len(found) + 1, dtype=np.int32) * N_FEATURES), pa.array(found.ravel()))

    return computed(F.col(text)).alias("features")


def score(ranker: Ranker, text: Column) -> Column:
    """The quality of a text from 0 to 1; at least 0.5 for texts to keep. Null counts as empty."""

    @F.arrow_udf("double")
    def scored(texts: pa.Array) -> pa.Array:
        return pa.array(np.concatenate([ranker.scores(features(texts.slice(at, 1024))) for at in range(0, len(texts), 1024)] or [np.zeros(0)]))

    return scored(text)
