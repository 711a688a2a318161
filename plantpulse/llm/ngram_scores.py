"""Language-model scores of documents by stupid backoff over bigrams.

A word scores its bigram's count over the count of the word before, or, if the bigram is rarer than ``least_count``,
a fixed part of its own share of all words. Counts cover the whole corpus, so they are summed in tables partitioned by the hash of the
n-gram. Documents are dealt into blocks; a block looks up each different n-gram once, whatever number of its documents hold it, and
then sums the scores of each document.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .frames import FACTOR, LOWER, WORD_BYTES, mixed, pieces, prefix_sums, span_hashes, words_of

BACKOFF = 0.4


def _ngrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of all words, of each word with the one before (0 for a document's first word), and words per text."""
    words, counts = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
    for _, data, offsets in pieces(texts):
        data = LOWER[data]
        start, end, count = words_of(data, offsets, WORD_BYTES)
        words.append(span_hashes(prefix_sums(data), start, end))
        counts.append(count)
    word, count = np.concatenate(words), np.concatenate(counts)
    pair = np.zeros(len(word), np.uint64)
    pair[1:] = mixed(word[:-1] * np.uint64(FACTOR) + word[1:])
    first = (np.cumsum(count) - count)[count > 0]
    pair[first] = 0
    return word, pair, count


def _bounds(parts: int) -> np.ndarray:
    """The least hash of each part of the count table."""
    return np.array([i * (1 << 64) // parts for i in range(parts)], np.uint64)


def _distinct(word: np.ndarray, pair: np.ndarray, parts: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Sorted different n-grams, how often each occurs, the place of each word and pair among them, and where each part begins."""
    every, back, count = np.unique(np.concatenate([word, pair]), return_inverse=True, return_counts=True)
    return every, count, back, np.append(np.searchsorted(every, _bounds(parts)), len(every))


def _packed(values: np.ndarray) -> bytes:
    """Compressed with equal-ranking bytes side by side, since the high ones are mostly zero."""
    return pa.compress(values.view(np.uint8).reshape(-1, 8).T.tobytes(), "zstd", asbytes=True) if len(values) else b""


def _unpacked(data: bytes, length: int) -> np.ndarray:
    if not length:
        return np.zeros(0, np.uint64)
    plain = pa.decompress(data, 8 * length, "zstd", asbytes=True)
    return np.ascontiguousarray(np.frombuffer(plain, np.uint8).reshape(8, -1).T).view(np.uint64)[:, 0]


LOOKUP = "part int, block int, length long, words long, ngrams binary, counts binary"


def _lookups(parts: int):
    def run(key: tuple[pa.Scalar, ...], docs: pa.Table) -> pa.Table:
        word, pair, _ = _ngrams(docs["text"].combine_chunks())
        every, count, _, at = _distinct(word, pair, parts)
        words = np.bincount(np.searchsorted(_bounds(parts), word, "right") - 1, minlength=parts)
        spans = list(zip(at[:-1], at[1:]))
        return pa.table({"part": pa.array(range(parts), pa.int32()), "block": pa.array([key[0].as_py()] * parts, pa.int32()),
                         "length": pa.array([int(b - a) for a, b in spans], pa.int64()), "words": pa.array(words, pa.int64()),
                         "ngrams": pa.array([_packed(np.diff(every[a:b], prepend=np.uint64(0))) for a, b in spans], pa.binary()),
                         "counts": pa.array([_packed(count[a:b].astype(np.uint64)) for a, b in spans], pa.binary())})

    return run


def _summed(part: pa.Table) -> pa.Table:
    """For every block, the corpus counts of the n-grams it asked for, in the same order."""
    rows = part.to_pylist()
    grams = np.concatenate([np.cumsum(_unpacked(r["ngrams"], r["length"]), dtype=np.uint64) for r in rows])
    counts = np.concatenate([_unpacked(r["counts"], r["length"]) for r in rows]).astype(np.int64)
    _, back = np.unique(grams, return_inverse=True)
    total = np.bincount(back, counts).astype(np.uint64)[back] if len(back) else np.zeros(0, np.uint64)
    ends = np.cumsum([r["length"] for r in rows])
    return pa.table({"part": part["part"], "block": part["block"], "length": part["length"],
                     "words": pa.array([sum(r["words"] for r in rows)] * len(rows), pa.int64()), "ngrams": pa.array([None] * len(rows), pa.binary()),
                     "counts": pa.array([_packed(total[e - r["length"]:e]) for e, r in zip(ends, rows)], pa.binary())})


def _scored(least_count: int):
    def run(docs: pa.Table, answers: pa.Table) -> pa.Table:
        word, pair, count = _ngrams(docs["text"].combine_chunks())
        rows = sorted(answers.to_pylist(), key=lambda r: r["part"])
        known = np.concatenate([_unpacked(r["counts"], r["length"]) for r in rows]).astype(float)
        _, _, back, _ = _distinct(word, pair, 1)
        own, both = known[back[:len(word)]], known[back[len(word):]]
        before = np.concatenate([[1.0], own[:-1]])[:len(own)]
        everything = sum(r["words"] for r in rows)
        seen = (pair != 0) & (both >= least_count)
        score = np.log(np.where(seen, both / before, BACKOFF * own / max(everything, 1)))
        text = np.repeat(np.arange(len(count)), count)
        return pa.table({"doc_id": docs["doc_id"], "words": pa.array(count, pa.int64()), "backed_off": pa.array(np.bincount(text[~seen], minlength=len(count)), pa.int64()),
                         "log_score": pa.array(np.bincount(text, score, minlength=len(count)), pa.float64())})

    return run


def score(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", least_count: int = 2, block_bytes: int = 8 << 20) -> DataFrame:
    """``(doc_id, words, backed_off, log_score)`` for every row: its number of words, how many were scored without the
    word before, and the sum of the natural logarithms of their scores. Words are runs of letters, digits and characters beyond ASCII, without regard to ASCII case.

    A task holds a block of about ``block_bytes`` of text and its n-grams. Blocks exchange their n-grams with as many parts
    of the count table, so for very large corpora blocks should be as large as a task's memory allows. Null and empty texts have no words and score 0; repeated rows count and are scored each.
    """
    size = docs.agg(F.sum(F.octet_length(F.col(text)))).first()[0] or 0
    blocks = max(1, -(-size // block_bytes))
    dealt = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"), F.pmod(F.xxhash64(F.col(doc_id), F.col(text)), F.lit(blocks)).cast("int").alias("block"))
    counts = dealt.groupBy("block").applyInArrow(_lookups(blocks), LOOKUP).groupBy("part").applyInArrow(_summed, LOOKUP)
    kind = dealt.schema["doc_id"].dataType.simpleString()
    return dealt.groupBy("block").cogroup(counts.groupBy("block")).applyInArrow(_scored(least_count), f"doc_id {kind}, words long, backed_off long, log_score double")
