"""Near-duplicate documents by SimHash fingerprints and pigeonring filtering.

A fingerprint has 64 bits; two documents are linked if at most ``max_bits`` of them differ. The
fingerprint is cut into a ring of eight segments. If the differences of all segments add up to no
more than ``max_bits``, some segment starts a chain in which the first ``l`` segments together
never differ in more than ``l / 8`` of the budget. The head of such a chain is nearly equal, so
the exact segments it must hold serve as join keys; the whole chain and then the Hamming distance
are checked on the candidates.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .components import connected_components
from .frames import checkpointed

SEGMENTS = 8
CHAIN = 5
#: Buckets up to this size are compared pair by pair; larger ones yield a spanning forest.
SMALL_BUCKET = 16


def fingerprint_of(text: bytes, shingle_words: int = 3) -> int:
    """Bit i is set if it is set in over half of the 64-bit hashes of all word shingles."""
    words = text.lower().split()
    if not words:
        return 0
    width = min(shingle_words, len(words))
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(b" ".join(s), 42) for s in zip(*(words[i:] for i in range(width)))]
                      if width > 1 else [digest(w, 42) for w in words], np.uint64)
    ones = np.zeros(64, np.int64)
    for part in range(0, len(hashes), 1 << 14):
        bits = np.unpackbits(hashes[part:part + (1 << 14)].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(0, dtype=np.uint32)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view(np.uint64)[0])


def fingerprints(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", shingle_words: int = 3) -> DataFrame:
    """``(doc_id, fingerprint)``, the fingerprint as the signed long of its 64 bits. Texts are
    lower-cased in ASCII and split at ASCII white space; null texts and texts without words have
    fingerprint 0."""

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = [fingerprint_of(t.as_buffer().to_pybytes() if t.is_valid else b"", shingle_words) for t in batch.column(1)]
            yield pa.record_batch([batch.column(0), pa.array(np.array(values, np.uint64).view(np.int64))], ["doc_id", "fingerprint"])

    rows = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).cast("binary").alias("text"))
    return rows.mapInArrow(hashed, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, fingerprint long")


def chain_keys(max_bits: int) -> list[tuple[int, int]]:
    """(start segment, mask of the bits that must be equal) for every way in which a chain of
    ``CHAIN`` segments can keep within its budgets."""
    budget = [l * max_bits // SEGMENTS for l in range(1, CHAIN + 1)]
    exact = budget.count(0)
    keys = []
    for start in range(SEGMENTS):
        for more in combinations(range(exact, CHAIN), max(0, CHAIN - exact - budget[-1])):
            ring = [(start + i) % SEGMENTS for i in (*range(exact), *more)]
            keys.append((start, sum(0xFF << 8 * s for s in ring)))
    return keys


def within_budget(a: np.ndarray, b: np.ndarray, start: np.ndarray | int, max_bits: int) -> np.ndarray:
    """Whether the chain from segment ``start`` keeps within every proportional budget; its last
    budget is the Hamming distance of the whole fingerprints."""
    x = a ^ b
    turn = np.asarray(start, np.uint64) * np.uint64(8)
    x = (x >> turn) | (x << ((np.uint64(64) - turn) % np.uint64(64)))
    spent = np.cumsum(np.bitwise_count(x.reshape(-1, 1).view(np.uint8)), axis=1)
    return (spent <= np.arange(1, SEGMENTS + 1) * max_bits // SEGMENTS).all(1)


def forest(values: np.ndarray, start: int, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect the same fingerprints as all pairs within budget would, at most one
    for each fingerprint."""
    left, right, waiting = [], [], np.arange(len(values))
    while len(waiting):
        queue, waiting = [waiting[0]], waiting[1:]
        while queue and len(waiting):
            node = queue.pop()
            near = within_budget(values[waiting], values[node], start, max_bits)
            found, waiting = waiting[near], waiting[~near]
            left.append(np.full(len(found), node))
            right.append(found)
            queue.extend(found)
    return (np.concatenate(left), np.concatenate(right)) if left else (np.zeros(0, int),) * 2


def _bucket_links(max_bits: int):
    starts = np.array([s for s, _ in chain_keys(max_bits)])

    def linked(table: np.ndarray, key: np.ndarray, value: np.ndarray, node: np.ndarray) -> pa.RecordBatch:
        new = np.concatenate([[True], (table[1:] != table[:-1]) | (key[1:] != key[:-1])])
        first = np.flatnonzero(new)
        size = np.diff(np.append(first, len(key)))
        bucket, small = np.cumsum(new) - 1, np.repeat(size <= SMALL_BUCKET, size)
        a, b = [], []
        for step in range(1, min(SMALL_BUCKET, int(size.max(initial=0)))):
            i = np.flatnonzero(small[:-step] & (bucket[step:] == bucket[:-step]))
            i = i[within_budget(value[i], value[i + step], starts[table[i]], max_bits)]
            a.append(i)
            b.append(i + step)
        for k in np.flatnonzero(size > SMALL_BUCKET):
            i, j = forest(value[first[k]:first[k] + size[k]], int(starts[table[first[k]]]), max_bits)
            a.append(first[k] + i)
            b.append(first[k] + j)
        a, b = (np.concatenate(x).astype(int) if x else np.zeros(0, int) for x in (a, b))
        return pa.record_batch([pa.array(node[a]), pa.array(node[b])], ["a", "b"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept = None
        for batch in batches:
            now = [np.asarray(c) for c in batch.columns]
            now[2] = now[2].view(np.uint64)
            now = now if kept is None else [np.concatenate(x) for x in zip(kept, now)]
            if not len(now[0]):
                continue
            # The last bucket may go on in the next batch.
            open_from = int(np.flatnonzero((now[0] != now[0][-1]) | (now[1] != now[1][-1]))[-1] + 1) if (now[0][0], now[1][0]) != (now[0][-1], now[1][-1]) else 0
            if open_from:
                yield linked(*(x[:open_from] for x in now))
            kept = [x[open_from:] for x in now]
        if kept is not None and len(kept[0]):
            yield linked(*kept)

    return run


def near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", shingle_words: int = 3,
                    max_bits: int = 3) -> DataFrame:
    """``(doc_id, fingerprint, component_id)``: the fingerprint as 16 hex digits and the smallest
    document id reachable over links of at most ``max_bits`` (1 to 7) differing bits.

    Equal fingerprints are one node of the graph, so thousands of copies cost as much as one, and
    a dense bucket yields a spanning forest instead of all its pairs. Documents without words
    share fingerprint 0 and are linked like any other. Rows that repeat a ``doc_id`` come back as
    often as they came in; a null id takes no part in choosing the smallest. Other columns of
    ``docs`` are ignored; an empty table gives an empty result.
    """
    if not 1 <= max_bits < SEGMENTS:
        raise ValueError("max_bits must be between 1 and 7")
    marked = checkpointed(fingerprints(docs, doc_id, text, shingle_words))
    nodes = checkpointed(marked.groupBy("fingerprint").agg(F.min("doc_id").alias("node")))
    keys = F.array(*(F.struct(F.lit(i).alias("table"), F.col("fingerprint").bitwiseAND(F.lit(int(np.uint64(mask).astype(np.int64)))).alias("key"))
                     for i, (_, mask) in enumerate(chain_keys(max_bits))))
    buckets = (nodes.where("node is not null").select(F.explode(keys).alias("k"), "fingerprint", "node")
               .select("k.table", "k.key", "fingerprint", "node")
               .repartition("table", "key").sortWithinPartitions("table", "key"))
    kind = nodes.schema["node"].dataType.simpleString()
    links = buckets.mapInArrow(_bucket_links(max_bits), f"a {kind}, b {kind}")
    classes = nodes.join(connected_components(links).withColumnRenamed("node", "member"), F.col("node") == F.col("member"), "left")
    return marked.join(classes.select("fingerprint", F.coalesce("component", "node").alias("component_id")), "fingerprint").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
