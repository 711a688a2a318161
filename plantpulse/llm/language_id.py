"""Language identification by a small convolutional network over bytes.

Filters of several widths slide over windows of fixed length; the largest response of each
filter in a window goes through a softmax layer. The network is trained here, in numpy, on labelled texts.
A text's scores are the means over all of its windows.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .frames import LOWER, computed_once, pieces

#: Given to texts without any letter.
UNDETERMINED = "und"
WIDTHS = (2, 3, 4)
FILTERS = 8
#: Bytes of a window; consecutive windows overlap by the longest filter less one.
WINDOW = 256
STEP = WINDOW - max(WIDTHS) + 1


@dataclass
class ByteNet:
    """``filters[k]`` holds, for a width of WIDTHS[k], the response to each byte at each place."""

    languages: list[str]
    filters: list[np.ndarray]
    bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    def pooled(self, windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Largest response and its place for every window and filter."""
        best, place = [], []
        for width, table in zip(WIDTHS, self.filters):
            response = sum(table[j][windows[:, j:j + STEP]] for j in range(width))
            place.append(response.argmax(1))
            best.append(np.take_along_axis(response, place[-1][:, None], 1)[:, 0])
        return np.concatenate(best, 1) + self.bias, np.concatenate(place, 1)

    def probabilities(self, pooled: np.ndarray) -> np.ndarray:
        logits = np.maximum(pooled, 0) @ self.output + self.output_bias
        logits -= logits.max(1, keepdims=True)
        exp = np.exp(logits)
        return exp / exp.sum(1, keepdims=True)

    def fit(self, windows: np.ndarray, labels: np.ndarray, epochs: int, batch: int = 128, rate: float = 0.01, seed: int = 1) -> None:
        """Adam on the cross entropy; the gradient reaches only the bytes at each filter's best place."""
        rng = np.random.default_rng(seed)
        weights = [*self.filters, self.bias, self.output, self.output_bias]
        first, second = ([np.zeros_like(w) for w in weights] for _ in range(2))
        step = 0
        for _ in range(epochs):
            order = rng.permutation(len(windows))
            for at in range(0, len(order), batch):
                rows = order[at:at + batch]
                pooled, place = self.pooled(windows[rows])
                error = self.probabilities(pooled)
                error[np.arange(len(rows)), labels[rows]] -= 1
                error /= len(rows)
                back = (error @ self.output.T) * (pooled > 0)
                gradients = []
                for k, width in enumerate(WIDTHS):
                    own = slice(k * FILTERS, (k + 1) * FILTERS)
                    gradient = np.zeros_like(self.filters[k])
                    for j in range(width):
                        seen = np.take_along_axis(windows[rows], place[:, own] + j, 1)
                        np.add.at(gradient[j], (seen, np.arange(FILTERS)), back[:, own])
                    gradients.append(gradient)
                gradients += [back.sum(0), np.maximum(pooled, 0).T @ error, error.sum(0)]
                step += 1
                for w, g, m, v in zip(weights, gradients, first, second):
                    m += 0.1 * (g - m)
                    v += 0.001 * (g * g - v)
                    w -= (rate * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.999 ** step)) + 1e-8)).astype(w.dtype)

    def pair_tables(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Responses to pairs of bytes, so that a position takes three look-ups instead of nine:
        the first two bytes of every width, the third byte, and the last two bytes of width four."""
        two, three, four = self.filters
        pair = lambda a, b: (a[:, None] + b[None]).reshape(65536, FILTERS)
        return np.concatenate([pair(two[0], two[1]), pair(three[0], three[1]), pair(four[0], four[1])], 1), three[2], pair(four[2], four[3])


def windows_of(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Windows that cover every text whole, and the index of each window's text. The last window of a text
    is moved back to end with it; a text shorter than a window is filled up with spaces."""
    lengths = np.diff(offsets)
    counts = np.maximum(1, -(-(lengths - WINDOW) // STEP) + 1)
    text = np.repeat(np.arange(len(lengths)), counts)
    nth = np.arange(len(text)) - np.repeat(np.cumsum(counts) - counts, counts)
    start = offsets[text] + np.maximum(0, np.minimum(nth * STEP, lengths[text] - WINDOW))
    windows = np.lib.stride_tricks.sliding_window_view(np.concatenate([data, np.full(WINDOW, 32, np.uint8)]), WINDOW)[start]
    short = np.flatnonzero(lengths[text] < WINDOW)
    windows[short] = np.where(np.arange(WINDOW) < lengths[text[short], None], windows[short], 32)
    return windows, text


def train(labelled: DataFrame, text: str = "text", lang: str = "lang", rows_per_language: int = 1500, max_languages: int = 256,
          epochs: int = 12) -> ByteNet:
    """A network trained on at most ``rows_per_language`` texts of each label, chosen by a hash of the text,
    with one window from a place of each text that the hash gives as well. Rows with a null text or label, or without a letter, are left out.
    The ``max_languages`` most frequent labels are learned. Without any labelled text the network knows no language."""
    usable = labelled.select(F.col(text).alias("text"), F.col(lang).alias("lang")).where("lang is not null and text rlike '\\\\p{L}'")
    counts = usable.groupBy("lang").count().orderBy(F.desc("count"), "lang").limit(max_languages).collect()
    languages = sorted(r["lang"] for r in counts)
    net = ByteNet(languages, [], np.zeros(len(WIDTHS) * FILTERS, np.float32), np.zeros((len(WIDTHS) * FILTERS, len(languages)), np.float32), np.zeros(len(languages), np.float32))
    rng = np.random.default_rng(0)
    net.filters = [rng.normal(0, 0.3, (width, 256, FILTERS)).astype(np.float32) for width in WIDTHS]
    net.output[:] = rng.normal(0, 0.3, net.output.shape)
    if len(languages) < 2:
        return net
    shares = usable.sparkSession.createDataFrame([(r["lang"], min(1.0, 1.2 * rows_per_language / r["count"])) for r in counts], "lang string, share double")
    draw = F.xxhash64("text", F.lit(1))
    place = F.pmod(F.xxhash64("text", F.lit(2)), F.greatest(F.length("text") - WINDOW, F.lit(1))).cast("int") + 1
    sample = (usable.join(F.broadcast(shares), "lang").where(F.pmod(draw, F.lit(1_000_003)) < F.col("share") * 1_000_003)
              .select("lang", F.substring("text", place, WINDOW).alias("window"))
              .limit(2 * rows_per_language * len(languages)).toPandas().sort_values(["lang", "window"]))
    texts = pa.array(sample["window"])
    windows = np.concatenate([w[np.unique(t, return_index=True)[1]] for _, data, offsets in pieces(texts) for w, t in [windows_of(LOWER[data], offsets)]])
    net.fit(windows, np.searchsorted(languages, sample["lang"].to_numpy(str)), epochs)
    return net


def _scores(net: ByteNet, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Index of the best language of each text and its mean probability over the text's windows."""
    pairs, third, last = net.pair_tables()
    result = np.zeros((len(texts), len(net.languages)))
    for first, data, offsets in pieces(texts):
        windows, text = windows_of(LOWER[data], offsets)
        pooled = np.empty((len(windows), pairs.shape[1]), np.float32)
        for at in range(0, len(windows), 32):  # few enough to stay in the CPU cache
            part = np.ascontiguousarray(windows[at:at + 32].T)
            pair = part[:-1].astype(np.intp) << 8 | part[1:]
            response = np.take(pairs, pair[:STEP], 0)
            response[..., FILTERS:2 * FILTERS] += np.take(third, part[2:2 + STEP], 0)
            response[..., 2 * FILTERS:] += np.take(last, pair[2:2 + STEP], 0)
            pooled[at:at + 32] = response.max(0)
        np.add.at(result, first + text, net.probabilities(pooled + net.bias))
        result[first:first + len(offsets) - 1] /= np.bincount(text, minlength=len(offsets) - 1)[:, None]
    return result.argmax(1), result.max(1)


def identify(net: ByteNet, text: Column) -> Column:
    """A struct of ``lang``, one of the learned languages, and ``score``, its probability. A text
    that is null or has no letter is "und" with score 0, as is every text if no language was learned; a net of one language gives that with score 1."""

    @computed_once
    @F.arrow_udf("struct<lang string, score double>")
    def predicted(texts: pa.Array) -> pa.Array:
        best, score = _scores(net, texts)
        return pa.StructArray.from_arrays([pa.array(np.array(net.languages, object)[best], pa.string()), pa.array(score)], ["lang", "score"])

    none = F.struct(F.lit(UNDETERMINED).alias("lang"), F.lit(0.0).alias("score"))
    if not net.languages:
        return none
    return F.when(F.coalesce(text.rlike(r"\p{L}"), F.lit(False)), predicted(text)).otherwise(none)
