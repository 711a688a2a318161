import random

import numpy as np
import pytest
import xxhash

from plantpulse.llm import simhash
from plantpulse.llm.components import connected_components

SCHEMA = "doc_id long, text string, fingerprint string, component_id string"


def plain_fingerprint(text: str | None) -> int:
    words = [w for w in "".join(c.lower() if c.isascii() else c for c in text or "").replace("\t", " ").replace("\n", " ").split(" ") if w]
    shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << i for i in range(64) if 2 * sum(h >> i & 1 for h in hashes) > len(hashes))


def plain_components(values: list[int], links) -> list[int]:
    label = list(range(len(values)))
    while True:
        new = [min([label[i], *(label[j] for j in range(len(values)) if links(values[i], values[j]))]) for i in range(len(values))]
        if new == label:
            return label
        label = new


def test_equals_all_pairs(spark):
    rng = random.Random(5)
    words = [f"w{i}" for i in range(300)] + ["É", "Ünï", "ABC"]
    texts = [None, "", " \t ", "one", "One", "two words", "a  b\tc\nd"]
    for _ in range(25):
        base = [rng.choice(words) for _ in range(400)]
        for _ in range(6):
            copy = base.copy()
            for _ in range(rng.randrange(4)):
                copy[rng.randrange(len(copy))] = "changed"
            texts.append(" ".join(copy))
    texts += texts[-3:] + ["long " * 50_000]
    docs = spark.createDataFrame([(i, t, "x", "y") for i, t in enumerate(texts)], SCHEMA)
    got = {r.doc_id: r for r in simhash.near_duplicates(docs).collect()}
    plain = [plain_fingerprint(t) for t in texts]
    assert [got[i].fingerprint for i in range(len(texts))] == [f"{p:016x}" for p in plain]
    want = plain_components(plain, lambda a, b: (a ^ b).bit_count() <= 3)
    assert [got[i].component_id for i in range(len(texts))] == want
    assert len(set(want)) < len(texts) - 20


def test_odd_rows(spark):
    rows = [(1, "same text here", None, None), (1, "same text here", None, None), (None, "same text here", None, None), (0, None, None, None)]
    got = simhash.near_duplicates(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted((str(r.doc_id), r.component_id) for r in got) == [("0", 0), ("1", 1), ("1", 1), ("None", 1)]
    assert simhash.near_duplicates(spark.createDataFrame([], SCHEMA)).collect() == []


@pytest.mark.parametrize("max_bits", range(1, 8))
def test_every_link_shares_a_key_and_keeps_a_chain(max_bits):
    rng = np.random.default_rng(max_bits)
    keys = simhash.chain_keys(max_bits)
    for _ in range(300):
        a = int(rng.integers(0, 1 << 63))
        b = a
        for bit in rng.choice(64, max_bits, replace=False):
            b ^= 1 << int(bit)
        assert any((a ^ b) & mask == 0 and simhash.within_budget(np.array([a], np.uint64), np.array([b], np.uint64), start, max_bits)[0]
                   for start, mask in keys)


def test_large_buckets_stay_connected():
    values = np.arange(256, dtype=np.uint64)
    a, b = simhash.forest(values, 1, 3)
    assert len(a) == 255
    reached = {0}
    for _ in values:
        reached |= {int(y) for x, y in zip(a, b) if x in reached}
    assert len(reached) == 256


def test_components_of_a_long_path(spark):
    path = [(i + 1, i) for i in range(300)] + [(5, 5), (3, 2), (2, 3), (901, 900)]
    got = dict(connected_components(spark.createDataFrame(path, "a long, b long")).collect())
    assert got == {i: 0 for i in range(301)} | {900: 900, 901: 900}
