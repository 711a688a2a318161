"""Small helpers shared by the text operators."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import work_root


def read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def checkpointed(df: DataFrame) -> DataFrame:
    """``df`` computed once and kept in the shared checkpoint folder, so that a lost executor
    never restarts the whole lineage."""
    work_root(df.sparkSession)
    return df.checkpoint()


def small_side(df: DataFrame, rows: int = 500_000) -> DataFrame:
    """``df``, which should be checkpointed, marked for broadcast if it has at most ``rows`` short rows. The other side of a join then
    stays where it is; beyond that Spark shuffles both."""
    return F.broadcast(df) if df.count() <= rows else df


def computed_once(function: Callable[..., Column]) -> Callable[..., Column]:
    """A Python function of columns that Spark does not run a second time for a filter on its result: it copies only
    deterministic expressions into filters."""
    return function.asNondeterministic()


def pieces(texts: pa.Array, max_bytes: int = 1 << 18) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Consecutive texts as (index of the first text, UTF-8 bytes, offsets of each text's
    start and end). A piece holds about ``max_bytes``, so that numpy's temporary arrays stay in
    the CPU cache; a text longer than that is a piece of its own. Null counts as empty."""
    texts = texts.cast(pa.large_string()).fill_null("")
    if not len(texts):
        return
    _, offsets, data = texts.buffers()
    ends = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(ends, ends[first] + max_bytes, "right")) - 1)
        yield first, data[ends[first]:ends[last]], ends[first:last + 1] - ends[first]
        first = last


def words_of(data: np.ndarray, offsets: np.ndarray, in_word: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of every word in ``data`` and the number of words of each text.
    ``in_word`` says for each of the 256 byte values whether it belongs to a word; words never
    span two texts."""
    inside = np.concatenate([[False], in_word[data], [False]])
    change = inside[1:] != inside[:-1]
    cuts = offsets[1:-1][(offsets[1:-1] > 0) & (offsets[1:-1] < len(data))]
    cuts = cuts[inside[cuts] & inside[cuts + 1]]
    edges = np.flatnonzero(change)
    if len(cuts):
        edges = np.sort(np.concatenate([edges, np.repeat(np.unique(cuts), 2)]))
    starts, ends = edges[::2], edges[1::2]
    return starts, ends, np.diff(np.searchsorted(starts, offsets))


#: Bytes of words made of digits, lower-case letters and everything beyond ASCII.
WORD_BYTES = np.array([48 <= b <= 57 or 97 <= b <= 122 or b >= 128 for b in range(256)])

#: ASCII upper case to lower case; other bytes unchanged.
LOWER = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)], np.uint8)

#: A random value for each byte and an odd factor with its inverse modulo 2**64, for hashes of byte spans.
_BYTE = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64)
FACTOR = 0x9E3779B97F4A7C15
_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def _power_tables(length: int) -> list[np.ndarray]:
    if len(_powers[0]) < length:
        for i, factor in enumerate((FACTOR, pow(FACTOR, -1, 1 << 64))):
            steps = np.full(max(length, 2 * len(_powers[0])), factor, np.uint64)
            steps[0] = 1
            _powers[i] = np.cumprod(steps)
    return _powers


def mixed(values: np.ndarray) -> np.ndarray:
    """Spreads every bit of 64-bit values over all bits; different values stay different."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


def prefix_sums(data: np.ndarray) -> np.ndarray:
    """Sums from which ``span_hashes`` takes the hash of any span of ``data``."""
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE[data] * _power_tables(len(data) + 1)[0][:len(data)], out=sums[1:])
    return sums


def span_hashes(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hashes of the byte spans from ``starts`` to ``ends``; equal bytes have equal hashes
    wherever they stand."""
    return mixed((sums[ends] - sums[starts]) * _power_tables(len(sums))[1][starts])
