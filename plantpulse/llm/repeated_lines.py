"""Lines that stand in several documents, told as a bitmap of the lines to keep for each document instead of its text.

Hashes of all lines are range-partitioned and sorted by hash, document and line, so that each task reads the occurrences of a line
in order and keeps the first document's. The ranges also cut between documents: a line that stands nearly everywhere is dealt over many
tasks, which then learn from a row or two of each task where it began.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .frames import LOWER, checkpointed, computed_once, pieces, prefix_sums, span_hashes

#: ASCII white space, which is stripped at both ends of a line.
_BLANK = np.array([b == 32 or 9 <= b <= 13 for b in range(256)])
#: Random numbers whose sum over a line is a second hash of it.
_CHECK = np.random.default_rng(12).integers(1, 1 << 31, 256)


def _lines(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of every line and the number of lines of each text."""
    breaks = np.flatnonzero(data == 10)
    before = np.searchsorted(breaks, offsets[1:])
    ends = np.zeros(len(breaks) + len(before), np.int64)
    last = before + np.arange(len(before))
    broken = np.ones(len(ends), bool)
    broken[last] = False
    ends[last], ends[broken] = offsets[1:], breaks
    starts = np.concatenate([[0], (ends + broken)[:-1]])
    return starts, ends, np.diff(last, prepend=-1)


def _hashed(least: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, data, offsets in pieces(batch.column(2)):
                data = LOWER[data]
                start, end, count = _lines(data, offsets)
                ink = np.flatnonzero(~_BLANK[data])
                low, high = np.searchsorted(ink, start), np.searchsorted(ink, end)
                points = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
                line = np.flatnonzero(low < high)
                a, b = ink[low[line]], ink[high[line] - 1] + 1
                long = points[b] - points[a] >= least
                line, a, b = line[long], a[long], b[long]
                text = np.repeat(np.arange(len(count)), count)
                check = np.concatenate([[0], np.cumsum(_CHECK[data])])
                row = pa.array(first + text[line])
                yield pa.record_batch([pa.array(span_hashes(prefix_sums(data), a, b).view(np.int64)), pa.array((check[b] - check[a]).astype(np.int32)),
                                       batch.column(0).take(row), batch.column(1).take(row), pa.array((line - (np.cumsum(count) - count)[text[line]]).astype(np.int32))],
                                      ["hash", "check", "doc_id", "version", "line"])
    return run


def _same(a: pa.Array, b: pa.Array) -> np.ndarray:
    """Where two arrays agree; null agrees with null."""
    both = pc.and_(a.is_null(), b.is_null())
    return pc.or_(pc.fill_null(pc.equal(a, b), False), both).to_numpy(zero_copy_only=False)


def _later_occurrences(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Lines to drop from a sorted range. Those of the range's first hash in the first document it shows are only candidates and keep
    their hash, since the hash may begin in an earlier range. Rows without a line tell the first document of the first and the last hash."""
    names = ["doc_id", "version", "line", "hash", "check"]
    kept, opening = None, None
    for batch in batches:
        if not len(batch):
            continue
        rows = pa.Table.from_batches([batch] if kept is None else [kept, batch]).combine_chunks().to_batches()[0]
        key, check = np.asarray(rows.column(0)), np.asarray(rows.column(1))
        new = np.concatenate([[True], (key[1:] != key[:-1]) | (check[1:] != check[:-1])])
        first = np.flatnonzero(new)[np.cumsum(new) - 1]
        if opening is None:
            opening = (key[0], check[0])
            yield pa.record_batch([rows.column(2)[:1], pa.nulls(1, pa.int64()), pa.nulls(1, pa.int32()), rows.column(0)[:1], rows.column(1)[:1]], names)
        later = ~_same(rows.column(2), rows.column(2).take(pa.array(first)))
        candidate = ~later & (key == opening[0]) & (check == opening[1])
        at = np.flatnonzero((later | candidate) & (np.arange(len(key)) >= (kept is not None)))
        told = rows.take(pa.array(at))
        none = pa.array(later[at])
        yield pa.record_batch([told.column(2), told.column(3), told.column(4), pc.if_else(none, None, told.column(0)), pc.if_else(none, None, told.column(1))], names)
        kept = rows.slice(int(first[-1]), 1)
    if kept is not None:
        yield pa.record_batch([kept.column(2), pa.nulls(1, pa.int64()), pa.nulls(1, pa.int32()), kept.column(0), kept.column(1)], names)


def _bitmap(dropped: pa.Array) -> pa.Array:
    """Bitmaps of kept lines from the words, of 64 bits each, in which lines are dropped."""
    found = []
    for words in dropped:
        at, bits = (np.asarray(column) for column in words.values.flatten())
        keep = np.full(at.max() + 1, ~np.uint64(0))
        keep[at] = ~bits.view(np.uint64)
        found.append(zlib.compress(keep.tobytes()))
    return pa.array(found, pa.binary())


def repeated_lines(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", least: int = 10) -> DataFrame:
    """``(doc_id, version, n_dropped, keep)`` for every document that loses lines.

    Lines are compared without white space at their ends and without the case of A to Z. One of at least ``least`` characters that
    stands in several documents stays in that with the smallest id, as often as it stands there. ``keep`` is a compressed bitmap
    with a bit for each line up to the last dropped one, for ``kept_lines``; ``version`` is ``version_of`` the text.

    Rows that share an id are one document: lines they share stay. If their texts differ, each text has a row of its own. A null id is an id, smaller than all
    others; a null text is one empty line. Other columns are ignored, and an empty table gives an empty result.
    """
    rows = docs.select(F.col(doc_id).alias("doc_id"), version_of(F.col(text)).alias("version"), F.col(text).alias("text"))
    kind = rows.schema["doc_id"].dataType.simpleString()
    order = ["hash", "check", "doc_id", "version", "line"]
    hashes = rows.mapInArrow(_hashed(least), f"hash long, check int, doc_id {kind}, version long, line int")
    found = checkpointed(hashes.repartitionByRange(*order).sortWithinPartitions(*order)
                         .mapInArrow(_later_occurrences, f"doc_id {kind}, version long, line int, hash long, check int"))
    # At most two rows for each task.
    begins = found.where("line is null").groupBy("hash", "check").agg(F.min(F.struct("doc_id")).alias("first"))
    dropped = (found.where("line is not null").join(F.broadcast(begins), ["hash", "check"], "left")
               .where(F.col("hash").isNull() | ~F.col("doc_id").eqNullSafe(F.col("first.doc_id"))))
    words = (dropped.groupBy("doc_id", "version", F.expr("line div 64").cast("int").alias("word"))
             .agg(F.bit_or(F.expr("shiftleft(1L, line % 64)")).alias("bits")))
    return (words.groupBy("doc_id", "version").agg(F.sum(F.bit_count("bits")).alias("n_dropped"), F.collect_list(F.struct("word", "bits")).alias("words"))
            .select("doc_id", "version", "n_dropped", F.arrow_udf(_bitmap, "binary")("words").alias("keep")))


def version_of(text: Column) -> Column:
    return F.xxhash64(text)


def kept_lines(text: Column, keep: Column) -> Column:
    """The lines of a text that its bitmap keeps; all of them if it is null."""

    @computed_once
    @F.arrow_udf("string")
    def kept(texts: pa.Array, bitmaps: pa.Array) -> pa.Array:
        found = []
        for whole, bitmap in zip(texts.to_pylist(), bitmaps.to_pylist()):
            if bitmap is not None:
                lines = (whole or "").split("\n")
                bits = np.unpackbits(np.frombuffer(zlib.decompress(bitmap), np.uint8), bitorder="little")[:len(lines)]
                whole = "\n".join([lines[i] for i in np.flatnonzero(bits)] + lines[len(bits):])
            found.append(whole)
        return pa.array(found, pa.string())

    return kept(text, keep)
