"""Removal of passages that stand earlier in the corpus, by a distributed sort of text suffixes.

A byte is removed if a string of ``length`` bytes that covers it also starts earlier: in a document with
a smaller id, or earlier in the same one. Not every suffix has to be sorted. In each string of that length, the
``GRAM`` bytes with the smallest hash are its anchor; equal strings have equal anchors at equal places, and
consecutive strings mostly share theirs.

1. Anchors are matched by fingerprint, which leaves those that occur at least twice.
2. Each task sorts the suffixes that start at its anchors and exchanges the sorted runs front-coded: a
   suffix is stored as the length of the prefix it shares with the one before it, and the rest.
3. Runs are merged by a loser tree that knows these prefixes and compares only the bytes behind them.
   The shared prefixes of neighbours, with the bytes before each anchor, tell which strings are equal.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .frames import FACTOR, checkpointed, computed_once, mixed, pieces, prefix_sums, span_hashes

GRAM = 24
_PLACE = np.uint64(0xFFFFFFFF)
_NONE = -(1 << 63)


def anchors(data: np.ndarray, offsets: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """The anchors of all strings of ``length`` bytes: text index, hash of the anchor, place in the text,
    and the least and largest distance from the start of a string that has it."""
    if len(data) < length:
        return (np.zeros(0, np.int64),) * 5
    at = np.arange(len(data) - GRAM + 1)
    hashes = span_hashes(prefix_sums(data), at, at + GRAM)
    least, covered, width = (hashes & ~_PLACE) | at.astype(np.uint64), 1, length - GRAM + 1
    while 2 * covered <= width:
        least, covered = np.minimum(least[:-covered], least[covered:]), 2 * covered
    if covered < width:
        least = np.minimum(least[:covered - width], least[width - covered:])
    text = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))[:len(least)]
    start = np.flatnonzero(np.arange(len(least)) + length <= offsets[text + 1])
    anchor, text = (least[start] & _PLACE).astype(np.int64), text[start]
    first = np.flatnonzero(np.concatenate([[True], anchor[1:] != anchor[:-1]])[:len(anchor)])
    last = np.append(first[1:], len(anchor)) - 1 if len(first) else first
    anchor, text = anchor[first], text[first]
    return text, hashes[anchor], anchor - offsets[text], anchor - start[last], anchor - start[first]


def _spots(length: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = np.asarray(batch.column(0))
            found = [(rows[first + text], code, place << 16 | near << 8 | far) for first, data, offsets in pieces(batch.column(1))
                     for text, code, place, near, far in [anchors(data, offsets, length)]]
            row, code, spot = (np.concatenate(x) if found else np.zeros(0, np.int64) for x in (zip(*found) if found else ((),) * 3))
            # 48 bits are enough to rule out nearly all anchors that occur once.
            code = (code.astype(np.uint64) >> np.uint64(16)).astype(np.int64)
            _, first, back, count = np.unique(code, return_index=True, return_inverse=True, return_counts=True)
            twice = count[back] > 1
            # One of the equal anchors of a batch goes to where other batches look for it.
            told = np.zeros(len(code), bool)
            told[first] = True
            yield pa.record_batch([pa.array(row), pa.array(code), pa.array(spot), pa.array(twice), pa.array(twice & ~told)],
                                  ["row", "code", "spot", "twice", "settled"])

    return run


def _repeated(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Passes on the rows, sorted by code, whose code occurs again or is known to."""
    held = None
    for batch in batches:
        now = [np.asarray(batch.column(i)) if i != 3 else np.asarray(batch.column(i).cast(pa.int8())).astype(bool) for i in range(4)]
        if not len(now[0]):
            continue
        if held is not None:
            now = [np.concatenate(x) for x in zip(held, now)]
        row, code, spot, known = now
        same = code[1:] == code[:-1]
        known = known.copy()
        known[1:] |= same
        known[:-1] |= same
        held = [row[-1:], code[-1:], spot[-1:], known[-1:]]
        yield pa.record_batch([pa.array(row[:-1][known[:-1]]), pa.array(spot[:-1][known[:-1]])], ["row", "spot"])
    if held is not None and held[3][0]:
        yield pa.record_batch([pa.array(held[0]), pa.array(held[2])], ["row", "spot"])


def shared_prefix(a: bytes, b: bytes, known: int = 0) -> int:
    """Length of the common prefix of ``a`` and ``b``, of which ``known`` bytes are not compared again."""
    end = min(len(a), len(b))
    while known + 16 <= end and a[known:known + 16] == b[known:known + 16]:
        known += 16
    while known < end and a[known] == b[known]:
        known += 1
    return known


def front_coded(suffixes: list[bytes]) -> tuple[bytes, bytes, bytes]:
    """Sorted suffixes as the lengths of their prefixes shared with the one before, and of their rests, and all the rests."""
    shared, before = [], b""
    for suffix in suffixes:
        shared.append(shared_prefix(before, suffix))
        before = suffix
    rests = [s[n:] for s, n in zip(suffixes, shared)]
    return bytes(shared), bytes(map(len, rests)), b"".join(rests)


def _decoded(shared: bytes, rest: bytes, rests: bytes) -> Iterator[tuple[int, bytes]]:
    suffix, at = b"", 0
    for common, more in zip(shared, rest):
        suffix = suffix[:common] + rests[at:at + more]
        at += more
        yield common, suffix


def merged(runs: list[tuple[bytes, bytes, bytes]]) -> tuple[np.ndarray, np.ndarray]:
    """Merges front-coded runs. Gives the run of each suffix in sorted order, and the length of the prefix it shares
    with the one before. Every waiting suffix knows the prefix that it shares with the last one put out. Of two that wait, the one
    with the longer prefix is the smaller; only with equal prefixes are the bytes behind them compared."""
    size = 1 << max(0, (len(runs) - 1).bit_length())
    sources = [_decoded(*run) for run in runs]
    heads: list[tuple[int, bytes] | None] = [next(s, None) for s in sources] + [None] * (size - len(runs))
    suffixes = [h[1] if h else None for h in heads]
    shared = [0 if h else -1 for h in heads]  # -1: the run has ended, larger than everything
    losers = [0] * size

    def play(a: int, b: int) -> tuple[int, int]:
        """The winner and the loser, whose prefix becomes the one it shares with the winner."""
        m, n = shared[a], shared[b]
        if m != n:
            return (a, b) if m > n else (b, a)
        if m < 0:
            return a, b
        x, y = suffixes[a], suffixes[b]
        common = shared_prefix(x, y, m)
        if x[common:common + 1] <= y[common:common + 1]:
            shared[b] = common
            return a, b
        shared[a] = common
        return b, a

    best = list(range(size))
    level = size
    while level > 1:
        level //= 2
        for i in range(level):
            best[i], losers[level + i] = play(best[2 * i], best[2 * i + 1])
    winner, order, prefixes = best[0], [], []
    while shared[winner] >= 0:
        order.append(winner)
        prefixes.append(shared[winner])
        head = next(sources[winner], None)
        shared[winner], suffixes[winner] = head if head else (-1, None)
        node = (size + winner) // 2
        while node:
            winner, losers[node] = play(winner, losers[node])
            node //= 2
    return np.array(order, np.int64), np.array(prefixes, np.int64)


RUN = ("bucket int, shared binary, rest binary, rests binary, befores binary, doc array<long>, row array<long>, "
       "spot array<long>, copy_row array<long>, copy_spot array<long>")


def _packed(data: bytes) -> bytes:
    return pa.compress(data, "zstd", asbytes=True) if data else b""


def _unpacked(data: bytes, size: int) -> bytes:
    return pa.decompress(data, size, "zstd", asbytes=True) if size else b""


def _runs(length: int, buckets: int):
    """Sorted runs of the suffixes at the anchors of each batch, one for each bucket of anchors. Of anchors with
    equal bytes on both sides only the earliest is sorted: the others are repeats for certain and are dealt out evenly."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            seen: dict = {}
            copies = []
            docs, rows, texts, spots = batch.columns
            docs, rows = docs.to_pylist(), rows.to_pylist()
            for i in sorted(range(len(rows)), key=lambda i: (_NONE if docs[i] is None else docs[i], rows[i])):
                text = texts[i].as_buffer().to_pybytes()
                for spot in sorted(spots[i].as_py()):
                    place, near, far = spot >> 16, spot >> 8 & 255, spot & 255
                    key = (text[place:place + length - near], text[place - far:place], near)
                    if key in seen:
                        if seen[key][1:] != (rows[i], spot):
                            copies.append((rows[i], spot))
                    else:
                        seen[key] = (_NONE if docs[i] is None else docs[i], rows[i], spot)
            if not seen:
                continue
            keys = sorted(seen)
            hashed = np.frombuffer(b"".join(k[0][:GRAM] for k in keys), np.uint8)
            first = np.arange(len(keys)) * GRAM
            bucket = (span_hashes(prefix_sums(hashed), first, first + GRAM) % np.uint64(buckets)).astype(np.int64)
            order = np.argsort(bucket, kind="stable")
            parts = np.split(order, np.flatnonzero(np.diff(bucket[order])) + 1)
            out = []
            for n, part in enumerate(parts):
                own, also = [keys[i] for i in part], copies[n::len(parts)]
                doc, row, spot = zip(*(seen[k] for k in own))
                shared, rest, rests = front_coded([k[0] for k in own])
                out.append((int(bucket[part[0]]), shared, rest, _packed(rests), _packed(b"".join(k[1] for k in own)), doc, row, spot,
                            [c[0] for c in also], [c[1] for c in also]))
            names = [c.split()[0] for c in RUN.split(", ")]
            kinds = [pa.int32(), *[pa.binary()] * 4, *[pa.list_(pa.int64())] * 5]
            for at in range(0, len(out), 64):
                yield pa.record_batch([pa.array(c, k) for c, k in zip(zip(*out[at:at + 64]), kinds)], names)

    return run


def _first_of_equals(runs: list[dict], length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, first and last byte of the repeated strings of a bucket of anchors."""
    run, shared = merged([(r["shared"], r["rest"], _unpacked(r["rests"], sum(r["rest"]))) for r in runs])
    within = np.empty(len(run), np.int64)
    by_run = np.argsort(run, kind="stable")
    starts = np.cumsum([0, *(len(r["row"]) for r in runs)])
    within[by_run] = np.arange(len(run))
    doc, row, spot = (np.concatenate([r[c] for r in runs])[within] for c in ("doc", "row", "spot"))
    assert starts[-1] == len(run)
    place, near, far = spot >> 16, spot >> 8 & 255, spot & 255
    before = np.frombuffer(b"".join(_unpacked(r["befores"], sum(s & 255 for s in r["spot"])) for r in runs), np.uint8)
    reach = np.concatenate([r["spot"] for r in runs]) & 255
    end = np.cumsum(reach)[within]
    # From here on in order of appearance in the corpus, each anchor once.
    age = np.lexsort((place, row, doc))
    new = np.concatenate([[True], (np.diff(row[age]) != 0) | (np.diff(spot[age]) != 0)])
    age = age[new]
    repeated = np.zeros((len(age), int(far.max()) + 2), np.int8)
    back, row, place, near, far, end = np.zeros(len(age), np.uint64), row[age], place[age], near[age], far[age], end[age]
    for distance in range(int(far.max()) + 1):
        if distance:
            inside = np.flatnonzero(far >= distance)
            back[inside] = mixed(back[inside] + before[end[inside] - distance].astype(np.uint64) + np.uint64(distance << 8))
        active = np.flatnonzero((near <= distance) & (distance <= far))
        equal_after = np.cumsum(shared < length - distance)[age[active]].astype(np.uint64)
        _, first = np.unique(back[active] * np.uint64(FACTOR) + equal_after, return_index=True)
        repeated[active, distance] = 1
        repeated[active[first], distance] = 0
    change = np.diff(repeated, axis=1, prepend=0)
    item, low = np.nonzero(change == 1)
    high = np.nonzero(change == -1)[1] - 1
    return row[item], place[item] - high, place[item] - low + length


def _spans(length: int):
    def run(group: pa.Table) -> pa.Table:
        runs = group.to_pylist()
        row, start, end = _first_of_equals([r for r in runs if len(r["row"])], length)
        copy, spot = (np.array([x for r in runs for x in r[c]], np.int64) for c in ("copy_row", "copy_spot"))
        return pa.table({"row": np.concatenate([row, copy]), "start": np.concatenate([start, (spot >> 16) - (spot & 255)]),
                         "end": np.concatenate([end, (spot >> 16) - (spot >> 8 & 255) + length])})

    return run


def repeated_passages(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", length: int = 100, anchors_per_bucket: int = 50_000) -> DataFrame:
    """``docs`` with a column ``repeats``: an array of ``start`` and ``end``, unordered and overlapping, of the byte spans of the UTF-8 text
    that a string of ``length`` bytes (``GRAM`` to 255) starting earlier repeats. Null where there are none.

    Ids are integers; null counts as the smallest. Rows with equal id and text are one document, and each gets its
    spans; different texts with the same id count as two documents. Null texts are empty. Columns named ``row`` and ``repeats`` are replaced.
    """
    if not GRAM <= length <= 255:
        raise ValueError(f"length must be between {GRAM} and 255")
    keyed = docs.drop("repeats").withColumn("row", F.xxhash64(F.col(doc_id), F.col(text)))
    spots = keyed.select("row", F.col(text).alias("text")).mapInArrow(_spots(length), "row long, code long, spot long, twice boolean, settled boolean")
    looked_up = (spots.repartition(F.when(F.col("settled"), F.xxhash64("row", "spot")).otherwise(F.col("code")))
                 .select("row", "code", "spot", "twice").sortWithinPartitions("code"))
    found = checkpointed(looked_up.mapInArrow(_repeated, "row long, spot long").groupBy("row").agg(F.collect_set("spot").alias("spots")))
    total = found.agg(F.sum(F.size("spots"))).first()[0] or 0
    # Joined as it is below, so that Spark shuffles the texts once for both joins.
    runs = keyed.join(found, "row").select(F.col(doc_id).cast("long").alias("doc"), "row", F.col(text).cast("binary").alias("text"), "spots").mapInArrow(
        _runs(length, max(1, -(-total // anchors_per_bucket))), RUN)
    spans = runs.groupBy("bucket").applyInArrow(_spans(length), "row long, start long, end long")
    return keyed.join(spans.groupBy("row").agg(F.collect_list(F.struct("start", "end")).alias("repeats")), "row", "left").drop("row")


def without(text: Column, repeats: Column, whole_characters: bool = False) -> Column:
    """A struct of ``kept``, the bytes of ``text`` outside of ``repeats``, and ``spans``, the maximal spans removed.
    With ``whole_characters``, characters that are only partly covered stay, so that ``kept`` is valid UTF-8."""

    @computed_once
    @F.arrow_udf("struct<kept binary, spans array<struct<start long, end long>>>")
    def cut(texts: pa.Array, repeats: pa.Array) -> pa.Array:
        out = []
        for value, found in zip(texts, repeats):
            data, spans, kept, at = value.as_buffer().to_pybytes() if value.is_valid else b"", [], [], 0
            for span in sorted((s["start"], s["end"]) for s in found.as_py() or []):
                if spans and span[0] <= spans[-1][1]:
                    spans[-1][1] = max(spans[-1][1], span[1])
                else:
                    spans.append([*span])
            if whole_characters:
                for span in spans:
                    while span[0] < span[1] and data[span[0]] & 0xC0 == 0x80:
                        span[0] += 1
                    while span[1] < len(data) and span[1] > span[0] and data[span[1]] & 0xC0 == 0x80:
                        span[1] -= 1
            for start, end in spans:
                kept.append(data[at:start])
                at = end
            out.append({"kept": b"".join([*kept, data[at:]]), "spans": [{"start": s, "end": e} for s, e in spans]})
        return pa.array(out, pa.struct([("kept", pa.binary()), ("spans", pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())])))]))

    data = F.coalesce(text, F.lit("")).cast("binary")
    return F.when(repeats.isNull(), F.struct(data.alias("kept"), F.expr("cast(array() as array<struct<start: bigint, end: bigint>>)").alias("spans"))).otherwise(cut(data, repeats))
