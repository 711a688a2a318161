"""Mixes sources, languages and topics to target shares of the words.

Iterative proportional fitting rakes the word counts of the cells (combinations of source, language and topic)
until every marginal has its target. A document's probability of being drawn follows from its cell's factor.
Topics are found here: documents are grouped by their vocabulary.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .frames import LOWER, WORD_BYTES, checkpointed, computed_once, pieces, prefix_sums, span_hashes, words_of

#: Buckets into which words are hashed for finding topics.
VOCABULARY = 512


def _vocabulary(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Square roots of word counts by hash bucket, of length one; and the number of words."""
    rows, words = np.zeros((len(texts), VOCABULARY), np.float32), np.zeros(len(texts), np.int64)
    for first, data, offsets in pieces(texts):
        data = LOWER[data]
        start, end, count = words_of(data, offsets, WORD_BYTES)
        bucket = (span_hashes(prefix_sums(data), start, end) % np.uint64(VOCABULARY)).astype(np.int64)
        n = len(count)
        rows[first:first + n] = np.sqrt(np.bincount(np.repeat(np.arange(n), count) * VOCABULARY + bucket, minlength=n * VOCABULARY).reshape(n, -1))
        words[first:first + n] = count
    return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-9), words


@dataclass
class Topics:
    """Centres of groups of texts by what sets their words apart from others in the same language."""

    languages: list[str]
    usual: np.ndarray
    centres: np.ndarray

    def apart(self, rows: np.ndarray, langs: pa.Array) -> np.ndarray:
        """What is left of vocabularies without that of their language; unknown languages share one, the last."""
        known = {lang: i for i, lang in enumerate(self.languages)}
        rows = rows - self.usual[[known.get(lang, len(known)) for lang in langs.to_pylist()]]
        return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-9)


def _unpacked(vectors: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(vectors.to_pylist()), np.float16).reshape(-1, VOCABULARY).astype(np.float32)


def _sums(vocabularies: DataFrame, groups: int, group_of: Callable[[np.ndarray, pa.Array], tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
    """Sums over all rows of the vectors that ``group_of`` makes of ``(vector, lang)``, by the group it gives them. Whole multiples
    of 2**-20 are added, so that the order of rows makes no difference."""

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((groups, VOCABULARY), np.int64)
        for batch in batches:
            for at in range(0, len(batch), 2048):
                part = batch.slice(at, 2048)
                rows, group = group_of(_unpacked(part.column(0)), part.column(1))
                whole = np.rint(rows * float(1 << 20)).astype(np.int64)
                for g in np.unique(group):
                    sums[g] += whole[group == g].sum(0)
        cell = np.flatnonzero(sums)
        yield pa.record_batch([pa.array(cell), pa.array(sums.ravel()[cell])], ["cell", "total"])

    found = np.zeros(groups * VOCABULARY)
    for row in vocabularies.select("vector", "lang").mapInArrow(partial, "cell long, total long").groupBy("cell").agg(F.sum("total").alias("total")).collect():
        found[row["cell"]] = row["total"] / (1 << 20)
    return found.reshape(groups, VOCABULARY)


def find_topics(docs: DataFrame, text: str = "text", lang: str = "lang", topics: int = 8, rows: int = 3000, rounds: int = 15) -> Topics:
    """Topics of all texts by spherical k-means, which ends when the centres are almost still or after ``rounds``. Null texts are left out.
    Only the first centres come from a sample: about ``rows`` different texts chosen by a hash."""

    @computed_once
    @F.arrow_udf("binary")
    def packed(texts: pa.Array) -> pa.Array:
        return pa.array([row.tobytes() for at in range(0, len(texts), 512) for row in _vocabulary(texts.slice(at, 512))[0].astype(np.float16)], pa.binary())

    known = checkpointed(docs.where(F.col(text).isNotNull()).select(packed(F.col(text)).alias("vector"), F.col(lang).cast("string").alias("lang"), F.xxhash64(text).alias("hash")))
    counts = {row["lang"]: row["count"] for row in known.groupBy("lang").count().collect()}
    languages = sorted(set(counts) - {None})
    number = {name: i for i, name in enumerate(languages)}
    sums = _sums(known, len(languages) + 1, lambda x, langs: (x, np.array([number.get(name, len(number)) for name in langs.to_pylist()])))
    usual = [sums[i] / counts[name] for i, name in enumerate(languages)] + [sums.sum(0) / max(1, sum(counts.values()))]
    found = Topics(languages, np.array(usual, np.float32), np.zeros((topics, VOCABULARY), np.float32))
    if not counts:
        return found

    def moved(sums: np.ndarray) -> np.ndarray:
        length = np.linalg.norm(sums, axis=1, keepdims=True)
        return np.where(length > 0, sums / np.maximum(length, 1e-9), found.centres).astype(np.float32)

    share = rows / max(1, known.agg(F.approx_count_distinct("hash")).first()[0])
    sample = known.where(F.pmod("hash", F.lit(1_000_003)) <= share * 1_000_003).groupBy("hash").agg(F.min(F.struct("lang", "vector")).alias("one"))
    chosen = sample.orderBy("hash").select("one.*").toArrow().combine_chunks()
    if not len(chosen):
        chosen = known.orderBy("hash", "lang").limit(rows).select("lang", "vector").toArrow().combine_chunks()
    x = found.apart(_unpacked(chosen["vector"]), chosen["lang"])
    found.centres = x[np.random.default_rng(0).integers(0, len(x), topics)]
    for _ in range(rounds):
        nearest = (x @ found.centres.T).argmax(1)
        found.centres = moved(np.array([x[nearest == k].sum(0) for k in range(topics)]))

    def nearest_centre(x: np.ndarray, langs: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        x = found.apart(x, langs)
        return x, (x @ found.centres.T).argmax(1)

    for _ in range(rounds):
        before, found.centres = found.centres, moved(_sums(known, topics, nearest_centre))
        if (before * found.centres).sum(1).min() > 0.9999:
            break
    return found


def topic_and_words(topics: Topics, text: Column, lang: Column) -> Column:
    """A struct of ``topic``, the number of the nearest centre, and ``words``, the number of words. Null counts as empty."""

    @computed_once
    @F.arrow_udf("struct<topic int, words long>")
    def found(texts: pa.Array, langs: pa.Array) -> pa.Array:
        topic, words = np.zeros(len(texts), np.int32), np.zeros(len(texts), np.int64)
        for at in range(0, len(texts), 512):
            rows, words[at:at + 512] = _vocabulary(texts.slice(at, 512))
            topic[at:at + 512] = (topics.apart(rows, langs.slice(at, 512)) @ topics.centres.T).argmax(1)
        return pa.StructArray.from_arrays([pa.array(topic), pa.array(words)], ["topic", "words"])

    return found(text, lang.cast("string"))


def rake(cells: np.ndarray, targets: list[np.ndarray], least: float = 0.02, most: float = 50.0, rounds: int = 300, tolerance: float = 1e-9) -> np.ndarray:
    """Factors of the cells (an array with one axis for each marginal) that give every marginal its target share.
    Targets of categories without any words go to the others in proportion. Factors stay between ``least`` and ``most``, so
    where targets contradict each other the marginals come as near as that allows and no cell is lost."""
    factors = np.ones_like(cells, float)
    total = cells.sum()
    for _ in range(rounds if total else 0):
        worst = 0.0
        for axis, target in enumerate(targets):
            others = tuple(i for i in range(cells.ndim) if i != axis)
            now = (cells * factors).sum(others)
            wanted = np.where(now > 0, target, 0)
            wanted = wanted / max(wanted.sum(), 1e-300) * total
            change = np.where(now > 0, wanted / np.maximum(now, 1e-300), 1)
            worst = max(worst, np.abs(change - 1).max())
            shape = [1] * cells.ndim
            shape[axis] = -1
            factors = np.clip(factors * change.reshape(shape), least, most)
        if worst < tolerance:
            break
    return factors


def at_most(shares: np.ndarray, most: float, growth: float = 4.0) -> np.ndarray:
    """Target shares of which none but the first, that of all rare values together, is above ``most``. The others grow by one
    factor, to ``growth`` times their share at most; what they can't take stays with those above."""
    limit = np.full(len(shares), most)
    limit[0] = np.inf
    low, high = 1.0, growth
    for _ in range(60):
        factor = (low + high) / 2
        low, high = (factor, high) if np.minimum(shares * factor, limit).sum() < shares.sum() else (low, factor)
    target = np.minimum(shares * high, limit)
    cut = np.maximum(shares - target, 0)
    return target + max(0.0, shares.sum() - target.sum()) * cut / max(cut.sum(), 1e-300)


def with_others(shares: np.ndarray, named: np.ndarray) -> np.ndarray:
    """Target shares where the last ones are ``named``. All before them keep their proportions and get what the named ones leave, but
    never less than they have: the named ones share the remainder in proportion."""
    others = shares[:len(shares) - len(named)]
    rest = max(1 - named.sum(), others.sum()) if others.sum() else 0.0
    return np.concatenate([rest * others / max(others.sum(), 1e-300), (1 - rest) * named / max(named.sum(), 1e-300)])


def reachable(shares: np.ndarray, limit: np.ndarray) -> np.ndarray:
    """Target shares of which none is above its ``limit``. The others take over what is cut off, in proportion."""
    cut = np.zeros(len(shares), bool)
    while ((over := ~cut & (shares > limit)) & (limit < 1)).any() and not (cut | over).all():
        cut |= over
        shares = np.where(cut, limit, shares * (1 - limit[cut].sum()) / max(shares[~cut].sum(), 1e-300))
    return shares


def mix(docs: DataFrame, targets: Mapping[str, Mapping[object, float] | Sequence[object] | float], weight: str, doc_id: str = "doc_id",
        keep: float = 0.6, repeats: int = 4, rare: float = 0.005, seed: int = 11) -> DataFrame:
    """``docs`` with ``draws``, how often the mix holds each of them, whether it is ``drawn`` at all and the ``probability`` of that.

    ``targets`` gives, by column, target shares of the sum of ``weight`` for some of its values; the others, null among them, keep
    at least the shares they have (see ``with_others``). A number is the largest share that any value should have (see ``at_most``).
    In both cases values without a target of their own that have less than ``rare`` of the weight count together; under a number, null does so too.
    A plain list of values evens them out instead: their targets are in proportion to
    the square roots of their shares. A document is drawn ``keep`` times the factor of its cell on average, and ``repeats`` times at most. A value too rare to
    reach its target that way gets what it can, and the others of its column share the rest, so that a few rare documents don't change the draw of all others. Cells are only as many
    as the product of the numbers of targets, so their sums are small enough for the driver. Draws depend on the id and ``seed`` alone.
    Null weights count as zero. Existing columns with the names of the new ones are replaced.
    """
    columns = list(targets)
    spark = docs.sparkSession
    totals = checkpointed(docs.groupBy(*columns).agg(F.sum(F.coalesce(F.col(weight), F.lit(0))).cast("double").alias("total")))
    everything = totals.agg(F.sum("total")).first()[0] or 0.0

    def own_cells(name: str) -> list[object]:
        if isinstance(targets[name], Sequence):
            return list(targets[name])
        sums = totals.groupBy(name).agg(F.sum("total").alias("total")).where((F.col("total") > 0) & (F.col("total") >= rare * everything))
        found = {row[0] for row in sums.collect()}
        if isinstance(targets[name], float):
            return sorted(found - {None})
        others = found - set(targets[name])
        return [None] * (None in others) + sorted(others - {None}) + list(targets[name])

    values = {name: own_cells(name) for name in columns}

    def category(name: str) -> Column:
        if not values[name]:
            return F.lit(0)
        known = F.array(*(F.lit(v).cast(docs.schema[name].dataType) for v in values[name]))
        null = values[name].index(None) + 1 if None in values[name] else 0
        return F.when(F.col(name).isNull(), null).otherwise(F.array_position(known, F.col(name))).cast("int")

    cells = np.zeros([len(values[c]) + 1 for c in columns])
    for row in totals.groupBy(*(category(c).alias(f"c{i}") for i, c in enumerate(columns))).agg(F.sum("total").alias("total")).collect():
        cells[tuple(row[f"c{i}"] for i in range(len(columns)))] = row["total"]
    shares = []
    for axis, column in enumerate(columns):
        now = cells.sum(tuple(i for i in range(cells.ndim) if i != axis)) / max(cells.sum(), 1e-300)
        if isinstance(targets[column], Mapping):
            shares.append(with_others(now, np.array(list(targets[column].values()), float)))
        elif isinstance(targets[column], float):
            shares.append(at_most(now, targets[column]))
        else:
            shares.append(np.sqrt(now) / max(np.sqrt(now).sum(), 1e-300))
        shares[-1] = reachable(np.where(now > 0, shares[-1], 0) / max(shares[-1][now > 0].sum(), 1e-300), now * repeats / keep)
    expected = keep * rake(cells, shares, most=repeats / keep)
    table = spark.createDataFrame([(*map(int, at), float(p)) for at, p in np.ndenumerate(expected)],
                                  ", ".join([*(f"_c{i} int" for i in range(len(columns))), "_p double"]))
    marked = docs.drop("probability", "drawn", "draws").withColumns({f"_k{i}": category(c) for i, c in enumerate(columns)})
    joined = marked.join(F.broadcast(table), [F.col(f"_k{i}") == F.col(f"_c{i}") for i in range(len(columns))])
    draw = F.pmod(F.xxhash64(F.col(doc_id), F.lit(seed)), F.lit(1 << 40)) / float(1 << 40)
    draws = (F.floor("_p") + (draw < F.col("_p") - F.floor("_p")).cast("int")).cast("int")
    return (joined.withColumns({"probability": F.least("_p", F.lit(1.0)), "draws": draws, "drawn": draws > 0})
            .drop("_p", *(f"_{k}{i}" for i in range(len(columns)) for k in "kc")))
