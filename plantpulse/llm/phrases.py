"""Phrases whose words stand together more often than chance would have it, by language.

Counts are kept as stripes: a word with a counter of what follows it in phrases of one length. Stripes of the same word are merged elementwise. So a task passes
on no more stripes than it has different words, however many phrases are frequent. Only phrases that may be frequent are counted.

The texts are read once for each length. While a task counts phrases of one length, it also adds up those of the next in a fixed number of counters by their hash.
Where the counters of all tasks together stay low, no phrase can be frequent, so the next reading leaves it out. A clash of hashes costs a useless count, never a wrong one.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .frames import LOWER, checkpointed, mixed, pieces, prefix_sums, span_hashes, words_of

_ENDS_PIECE = np.array([chr(b) in ".,;:!?\n\x0b\x0c\r" for b in range(256)])
_IN_WORD = ~_ENDS_PIECE & np.array([b not in (9, 32) for b in range(256)])
#: Stripes are cut into parts by the words that follow, so that those of frequent words are spread; that of no words, which all words follow, into more.
PARTS, FIRST_PARTS = 8, 256
#: Entries of stripes that a task holds before it passes them on.
HELD = 200_000
#: Hash counters that tasks exchange in one row.
BLOCK = 1 << 16
#: Longer words get a hash of their own: sums of powers are alike for some regular texts of 1,024 bytes and more.
LONG_WORD = 256


class _Runs:
    """The words of lower-cased texts with hashes of the runs that start at each of them."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray, langs: np.ndarray):
        self.start, self.end, count = words_of(data, offsets, _IN_WORD)
        self.text = np.repeat(np.arange(len(count)), count)
        ends = np.concatenate([[0], np.cumsum(_ENDS_PIECE[data])])
        self.joined = np.append((self.text[1:] == self.text[:-1]) & (ends[self.start[1:]] == ends[self.end[:-1]]), False)[:len(self.start)]
        words = span_hashes(prefix_sums(data), self.start, self.end)
        for i in np.flatnonzero(self.end - self.start > LONG_WORD).tolist():
            words[i] = xxhash.xxh64_intdigest(data[self.start[i]:self.end[i]].tobytes())
        self.word = mixed(words ^ langs[self.text])

    def of(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Hash of the run of ``length`` words from each word on, and whether a piece holds all of it."""
        if not length:
            return np.zeros(len(self.word), np.uint64), np.ones(len(self.word), bool)
        found, whole = self.word, np.ones(len(self.word), bool)
        for step in range(1, length):
            found = mixed(found * np.uint64(3) + _shifted(self.word, step))
            whole = whole & _shifted(self.joined, step - 1)
        return found, whole


def _shifted(values: np.ndarray, by: int) -> np.ndarray:
    return np.concatenate([values[by:], np.zeros(min(by, len(values)), values.dtype)])


def _lang_hashes(langs: pa.Array) -> np.ndarray:
    return np.array([xxhash.xxh64_intdigest(lang or "") for lang in langs.to_pylist()], np.uint64)


def _marked(bitmap: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    at = (hashes & np.uint64(len(bitmap) * 8 - 1)).astype(np.int64)
    return (bitmap[at >> 3] >> (at & 7).astype(np.uint8) & 1).astype(bool)


class _Entries:
    """Counted phrases by their hash; their texts, cut after the first word, are taken once."""

    def __init__(self) -> None:
        self.keys, self.counts, self.place, self.told = np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64), []

    def add(self, keys: np.ndarray) -> np.ndarray:
        """Counts ``keys`` and returns where each new one stands first. Their texts must be appended to ``told`` in this order."""
        key, index, n = np.unique(keys, return_index=True, return_counts=True)
        slot = np.searchsorted(self.keys, key)
        old = np.zeros(len(key), bool)
        inside = slot < len(self.keys)
        old[inside] = self.keys[slot[inside]] == key[inside]
        self.counts[slot[old]] += n[old]
        new = ~old
        self.keys, self.counts = np.insert(self.keys, slot[new], key[new]), np.insert(self.counts, slot[new], n[new])
        self.place = np.insert(self.place, slot[new], len(self.told) + np.arange(new.sum()))
        return index[new]

    def stripes(self) -> pa.RecordBatch:
        lang, prefix, following = zip(*(self.told[i] for i in self.place))
        text = lambda values: pa.array(values, pa.binary()).cast(pa.string())
        rows = pa.table({"lang": lang, "prefix": text(prefix), "part": (self.keys % np.where(np.array([not p for p in prefix]), np.uint64(FIRST_PARTS), np.uint64(PARTS))).astype(np.int32), "next": text(following), "n": self.counts})
        return _lists(rows.sort_by([("lang", "ascending"), ("prefix", "ascending"), ("part", "ascending")]))


_STRIPE = "lang string, prefix string, part int, next array<string>, n array<long>"
_STRIPE_NAMES = ["lang", "prefix", "part", "next", "n"]


def _and_nulls(stripes: pa.RecordBatch, last: str) -> pa.RecordBatch:
    """``stripes`` with the columns of rows that tell of a block of hash counters."""
    none = pa.nulls(len(stripes))
    return pa.record_batch([*stripes.columns, none.cast(pa.int32()), none.cast(pa.binary())], [*_STRIPE_NAMES, "block", last])


def _of_block(block: int, last: str, data: bytes) -> pa.RecordBatch:
    return pa.record_batch([pa.nulls(1, t) for t in (pa.string(), pa.string(), pa.int32(), pa.list_(pa.string()), pa.list_(pa.int64()))]
                           + [pa.array([block], pa.int32()), pa.array([data], pa.binary())], [*_STRIPE_NAMES, "block", last])


def _counted(length: int, longest: int, least: int, size: int, known: Broadcast | None, likely: Broadcast | None):
    """Stripes of the phrases that are one word longer than ``length``, and hash counters of those that are two words longer. ``known`` and ``likely`` mark
    the runs of ``length`` words and the phrases one word longer that may be frequent; without them all are."""
    limit = min(least, np.iinfo(np.uint32).max)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        entries, counters = _Entries(), np.zeros(size if length + 2 <= longest else 0, np.min_scalar_type(limit))

        for batch in batches:
            seeds, langs = _lang_hashes(batch.column(0)), [sys.intern(lang) for lang in batch.column(0).to_pylist()]
            for first, data, offsets in pieces(batch.column(1), 1 << 19):
                data = LOWER[data]
                runs = _Runs(data, offsets, seeds[first:first + len(offsets) - 1])
                longer, often = runs.of(length + 1)
                if known:
                    often = often & _marked(known.value, runs.of(length)[0])
                if likely:
                    often = often & _marked(likely.value, longer)
                at = np.flatnonzero(often)
                text = data.tobytes()
                for i in at[entries.add(longer[at])].tolist():
                    rest = i + 1 if length else i
                    entries.told.append((langs[first + int(runs.text[i])], text[runs.start[i]:runs.end[i]] if length else b"",
                                         b" ".join(text[runs.start[rest]:runs.end[i + length]].split())))
                if len(counters):
                    hashes, both = runs.of(length + 2)
                    cell, n = np.unique(hashes[both & often & _shifted(often, 1)] & np.uint64(size - 1), return_counts=True)
                    counters[cell] = np.minimum(counters[cell] + n, limit)
                if len(entries.keys) > HELD:
                    yield _and_nulls(entries.stripes(), "counters")
                    entries = _Entries()
        if len(entries.keys):
            yield _and_nulls(entries.stripes(), "counters")
        for block in range(0, len(counters), BLOCK):
            part = counters[block:block + BLOCK]
            if part.any():
                yield _of_block(block // BLOCK, "counters", part.tobytes())

    return run


def _added_up(least: int):
    """Stripes of the same word and part added up, and which counters of each block reach ``least`` over all tasks, from rows
    sorted by block, the stripes first."""
    limit = min(least, np.iinfo(np.uint32).max)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept, block, sums = None, None, None
        for batch in batches:
            stripes = batch.column(5).null_count
            if stripes:
                found = _merged(kept, pa.record_batch(batch.slice(0, stripes).columns[:5], _STRIPE_NAMES))
                yield _and_nulls(found.slice(0, len(found) - 1), "bits")
                kept = found.slice(len(found) - 1)
            for now, counters in zip(batch.column(5).slice(stripes).to_pylist(), batch.column(6).slice(stripes)):
                if now != block:
                    if block is not None:
                        yield _of_block(block, "bits", np.packbits(sums >= limit, bitorder="little").tobytes())
                    block, sums = now, 0
                sums = sums + np.frombuffer(counters.as_buffer(), np.min_scalar_type(limit)).astype(np.int64)
        if kept is not None:
            yield _and_nulls(kept, "bits")
        if block is not None:
            yield _of_block(block, "bits", np.packbits(sums >= limit, bitorder="little").tobytes())

    return run


def _lists(entries: pa.Table) -> pa.RecordBatch:
    """Rows of ``(lang, prefix, part, next, n)``, of which those of a stripe follow each other, as one row for each stripe."""
    entries = entries.combine_chunks()
    stripe = [entries[c].combine_chunks() if entries[c].num_chunks != 1 else entries[c].chunk(0) for c in entries.column_names]
    new = np.zeros(len(entries), bool)
    new[:1] = True
    for column in stripe[:3]:
        new[1:] |= pc.not_equal(column[1:], column[:-1]).to_numpy(zero_copy_only=False)
    first = np.flatnonzero(new)
    offsets = pa.array(np.append(first, len(entries)).astype(np.int32))
    return pa.record_batch([*(c.take(pa.array(first)) for c in stripe[:3]), *(pa.ListArray.from_arrays(offsets, c) for c in stripe[3:])], entries.column_names)


def _merged(kept: pa.RecordBatch | None, stripes: pa.RecordBatch) -> pa.RecordBatch:
    """Sorted stripes, of which ``kept`` comes first, with those of the same word and part added up."""
    rows = pa.Table.from_batches([stripes])
    if kept is not None:
        rows = pa.concat_tables([pa.Table.from_batches([kept]), rows], promote_options="permissive")
    rows = rows.combine_chunks().to_batches()[0]
    of = pc.list_parent_indices(rows.column(3))
    flat = pa.table([*(rows.column(i).take(of) for i in range(3)), pc.list_flatten(rows.column(3)), pc.list_flatten(rows.column(4))], _STRIPE_NAMES)
    # Groups come in any order, but the last stripe may go on in the next rows.
    return _lists(flat.group_by(_STRIPE_NAMES[:4]).aggregate([("n", "sum")]).rename_columns(_STRIPE_NAMES).sort_by([(c, "ascending") for c in _STRIPE_NAMES[:3]]))


def phrases(docs: DataFrame, text: str = "text", lang: str = "lang", longest: int = 5, least: int = 100, covered: int = 100, counters: int | None = None) -> DataFrame:
    """``(lang, phrase, a, l, r, n, score)`` for phrases of two to ``longest`` words that stand at least ``least`` times in a language.

    Texts are lower-cased in ASCII and cut into pieces at punctuation and line breaks, and those into words at spaces and tabs. ``a`` counts the
    phrase, ``n`` all words of the language. ``score`` is 1,000 times how much more often the phrase stands than its two parts would meet by chance, rounded
    down, for the cut where this is lowest, the first of them in a tie; ``l`` and ``r`` count these parts. A phrase is left out if a longer one,
    itself frequent enough, stands at least ``covered`` percent as often. A null language is ``und``, a null text is empty.

    Tasks hold ``counters`` hash counters, a power of two from 2**18: by default one for 64 characters of text, but 2**22 to 2**26. More of them save useless
    counts in larger corpora; results don't depend on them.
    """
    spark = docs.sparkSession
    texts = docs.select(F.coalesce(F.col(lang).cast("string"), F.lit("und")).alias("lang"), F.col(text).alias("text")).where("text is not null")
    if counters is None:
        characters = texts.agg(F.sum(F.length("text"))).first()[0] or 0
        counters = 1 << min(26, max(22, (characters // 64).bit_length()))
    levels, known, likely = [], None, None
    for length in range(longest):
        counted = texts.mapInArrow(_counted(length, longest, least, counters, known, likely), f"{_STRIPE}, block int, counters binary")
        # Tasks' own stripes are only shuffled; what is stored are the few frequent phrases.
        merged = (counted.repartition("lang", "prefix", "part", "block").sortWithinPartitions("block", "lang", "prefix", "part")
                  .mapInArrow(_added_up(least), f"{_STRIPE}, block int, bits binary"))
        often = F.filter(F.arrays_zip("next", "n"), lambda e: e["n"] >= least)
        total = F.aggregate("n", F.lit(0).cast("long"), lambda a, b: a + b)
        level = checkpointed(merged.select("lang", "prefix", F.lit(length).alias("length"), total.alias("total"), often.alias("often"), "block", "bits")
                             .where((F.size("often") > 0) | (F.col("length") == 0) | F.col("block").isNotNull()))
        levels.append(level.where("block is null").drop("block", "bits"))
        bitmap = np.zeros(counters // 8, np.uint8)
        for row in level.where("block is not null").select("block", "bits").collect():
            bitmap[row["block"] * BLOCK // 8:(row["block"] + 1) * BLOCK // 8] = np.frombuffer(row["bits"], np.uint8)
        known, likely = likely, spark.sparkContext.broadcast(bitmap)
    stripes = reduce(DataFrame.unionByName, levels)
    counts = stripes.select("lang", F.explode("often").alias("e"), "prefix", "length").select(
        "lang", F.concat_ws(" ", F.when(F.col("length") > 0, F.col("prefix")), "e.next").alias("phrase"), F.col("e.n").alias("a"), (F.col("length") + 1).alias("length"))
    words = stripes.where("length = 0").groupBy("lang").agg(F.sum("total").alias("n"))

    # A longer phrase around this one can't stand more often than one with just one more word, behind or before.
    within = F.array(F.expr("substring_index(phrase, ' ', length - 1)"), F.expr("substring_index(phrase, ' ', 1 - length)"))
    longer = counts.where("length > 2").select("lang", F.explode(within).alias("phrase"), F.col("a").alias("more")).groupBy("lang", "phrase").agg(F.max("more").alias("more"))
    candidates = (counts.where("length > 1").join(longer, ["lang", "phrase"], "left")
                  .where(F.col("more").isNull() | (F.col("more") * 100 < F.col("a") * covered)))

    cut = (candidates.select("lang", "phrase", "a", "length", F.explode(F.sequence(F.lit(1), F.col("length") - 1)).alias("cut"))
           .withColumns({"first": F.expr("substring_index(phrase, ' ', cut)"), "rest": F.expr("substring_index(phrase, ' ', cut - length)")}))
    parts = counts.where(F.col("length") < longest)
    scored = (cut.join(parts.select("lang", F.col("phrase").alias("first"), F.col("a").alias("l")), ["lang", "first"])
              .join(parts.select("lang", F.col("phrase").alias("rest"), F.col("a").alias("r")), ["lang", "rest"]).join(words, "lang"))
    score = F.expr("(1000 * cast(a as decimal(19,0)) * cast(n as decimal(19,0))) div (cast(l as decimal(19,0)) * cast(r as decimal(19,0)))")
    return (scored.groupBy("lang", "phrase", "a", "n").agg(F.min(F.struct(score.alias("score"), "cut", "l", "r")).alias("best"))
            .select("lang", "phrase", "a", "best.l", "best.r", "n", "best.score"))


def strongest(found: DataFrame, count: int) -> DataFrame:
    """The first ``count`` phrases of each language by score, then by number, then in the order of their bytes, with their ``rank``."""
    order = [F.desc("score"), F.desc("a"), "phrase"]
    some = found.withColumn("_some", F.pmod(F.xxhash64("phrase"), F.lit(64)))
    first = (some.withColumn("rank", F.row_number().over(Window.partitionBy("lang", "_some").orderBy(*order))).where(F.col("rank") <= count)
             .withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order)).cast("long")).where(F.col("rank") <= count))
    return first.select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
