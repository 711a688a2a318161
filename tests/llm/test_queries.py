"""The queries over a folder of tables, compared with plain Python over the same rows."""

import hashlib
import re
import zlib
from collections import defaultdict

import numpy as np
import pytest

from plantpulse.llm import queries

from .test_decontamination import words
from .test_phrases import counted
from .test_repeated_lines import without_later
from .test_repeated_passages import plain_repeats
from .test_simhash import plain_components, plain_fingerprint


def sha(data: bytes | str) -> str:
    return hashlib.sha256(data.encode() if isinstance(data, str) else data).hexdigest()


def fold(doc_id: int, folds: int) -> int:
    return zlib.crc32(str(doc_id).encode()) % folds


@pytest.fixture(scope="module")
def texts(spark, odd_dir):
    rows = spark.read.parquet(f"{odd_dir}/documents.parquet").select("doc_id", "text").collect()
    return dict(sorted(map(tuple, rows)))


def results(df, *columns):
    rows = df.select(*columns).collect()
    found = {r[0]: tuple(r)[1:] for r in rows}
    assert len(found) == len(rows)
    return found


def test_passages_removed(spark, odd_dir, texts):
    found = results(queries.passages_removed(spark, odd_dir), "doc_id", "n_bytes", "n_removed", "kept_sha256")
    data = [(t or "").encode() for t in texts.values()]
    left = plain_repeats(data, 100)
    assert found == {i: (len(d), len(d) - len(k), sha(k)) for i, d, k in zip(texts, data, left)}


def test_lines_removed(spark, odd_dir, texts):
    found = results(queries.lines_removed(spark, odd_dir), "doc_id", "n_lines", "n_dropped", "kept_sha256")
    assert found.keys() == texts.keys()
    for i, left in without_later(texts.items()):
        assert (found[i][0], found[i][2]) == ((texts[i] or "").count("\n") + 1, sha(left))
        if left:
            assert found[i][1] == found[i][0] - left.count("\n") - 1


def test_simhash_components(spark, odd_dir, texts):
    found = results(queries.simhash_components(spark, odd_dir), "doc_id", "fingerprint", "component_id")
    prints = [plain_fingerprint(re.sub("[\x0b-\r]", " ", t or "")) for t in texts.values()]
    ids = list(texts)
    labels = plain_components(prints, lambda a, b: (a ^ b).bit_count() <= 3)
    assert found == {i: (f"{p:016x}", ids[c]) for i, p, c in zip(ids, prints, labels)}


def test_benchmark_contamination(spark, odd_dir, texts):
    windows = defaultdict(set)
    for item in spark.read.parquet(f"{odd_dir}/benchmark.parquet").collect():
        w = words(item.text)
        width = min(10, len(w))
        for at in range(len(w) - width + 1 if w else 0):
            windows[tuple(w[at:at + width])].add(str(item.item_id))
    want = {}
    for i, text in texts.items():
        w, hit, items = words(text), set(), set()
        for width in {len(x) for x in windows}:
            for at in range(len(w) - width + 1):
                if found := windows.get(tuple(w[at:at + width])):
                    hit.update(range(at, at + width))
                    items |= found
        want[i] = (len(w), len(hit), len(items), sha(",".join(sorted(items))), bool(hit))
    assert results(queries.benchmark_contamination(spark, odd_dir), "doc_id", "n_words", "n_hit", "n_items", "items_sha256", "contaminated") == want


def test_license_notices(spark, odd_dir, texts):
    names = {("mit", "license"): "mit", ("apache", "license"): "apache", ("general", "public", "license"): "gpl"}
    found = results(queries.license_notices(spark, odd_dir), "doc_id", "n_words", "n_base", "first_word", "last_word", "base_labels", "labels")
    assert found.keys() == texts.keys()
    for i, text in texts.items():
        w = words(text)
        at = [(k, label) for name, label in names.items() for k in range(len(w)) if tuple(w[k:k + len(name)]) == name]
        starts = [k for k, _ in at]
        assert found[i][:5] == (len(w), len(at), min(starts, default=None), max(starts, default=None), ",".join(sorted({x for _, x in at})))
        assert {x for _, x in at} <= set(found[i][5].split(","))


def test_page_archive(spark, odd_dir):
    pages = {r.page_id: (r.html or "").encode() for r in spark.read.parquet(f"{odd_dir}/pages.parquet").collect()}
    first = {}
    for i in sorted(pages):
        first.setdefault(pages[i], i)
    again = {i: len(p) >= 100 and first[p] != i for i, p in pages.items()}
    want = {i: (len(p), sha(p), "revisit" if again[i] else "response", first[p] if again[i] else None) for i, p in pages.items()}
    assert results(queries.page_archive(spark, odd_dir), "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to") == want


def test_collocations(spark, odd_dir):
    rows = [(r.text, r.lang) for r in spark.read.parquet(f"{odd_dir}/documents.parquet").collect()]
    by_lang = defaultdict(list)
    for row in counted(rows, 100):
        by_lang[row[0]].append(row)
    want = []
    for found in by_lang.values():
        found.sort(key=lambda r: (-r[6], -r[2], r[1].encode()))
        want += [(r[0], n, *r[1:]) for n, r in enumerate(found[:2000], 1)]
    columns = ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
    assert sorted(map(tuple, queries.collocations(spark, odd_dir).select(columns).collect())) == sorted(want)


def test_learned_languages_and_quality(spark, odd_dir, texts):
    docs = {r.doc_id: r.lang for r in spark.read.parquet(f"{odd_dir}/documents.parquet").collect()}
    found = results(queries.document_languages(spark, odd_dir), "doc_id", "held_out", "lang_pred", "score")
    assert found.keys() == texts.keys()
    assert all(held == (fold(i, 4) == 2) and 0 <= score <= 1 for i, (held, _, score) in found.items())
    assert all((lang == "und") == (not any(c.isalpha() for c in texts[i] or "")) for i, (_, lang, _) in found.items())
    told = [found[i][1] == lang for i, lang in docs.items() if lang and found[i][0] and found[i][1] != "und"]
    assert np.mean(told) > 0.9
    quality = results(queries.document_quality(spark, odd_dir), "doc_id", "held_out", "score", "predicted")
    assert quality.keys() == texts.keys()
    assert all(held == (fold(i, 3) == 1) and 0 <= score <= 1 and predicted == (score >= 0.5) for i, (held, score, predicted) in quality.items())
    labels = [r for r in spark.read.parquet(f"{odd_dir}/labels.parquet").collect() if r.quality is not None and quality[r.doc_id][0] and texts[r.doc_id]]
    assert np.mean([quality[r.doc_id][2] == r.quality for r in labels]) > 0.9


def test_vector_neighbours(spark, odd_dir):
    rows = spark.read.parquet(f"{odd_dir}/embeddings.parquet").collect()
    column = next(c for c in rows[0].asDict() if isinstance(rows[0][c], list) or c in ("vec", "embedding", "vector"))
    usable = {r.vec_id: np.array(r[column], float) for r in rows if r[column] and None not in r[column]}
    usable = {i: v for i, v in usable.items() if np.isfinite(v).all() and v.any()}
    ids = np.array(sorted(usable))
    matrix = np.array([usable[i] for i in ids])
    found = defaultdict(list)
    for r in queries.vector_neighbours(spark, odd_dir).orderBy("query_id", "rank").collect():
        assert r.score == pytest.approx(float(usable[r.query_id] @ usable[r.vec_id]), abs=1e-9)
        found[r.query_id].append(r.vec_id)
    assert found.keys() == {i for i in ids if i % 20 == 0}
    hits = 0
    for query, near in found.items():
        others = ids != query
        order = np.lexsort((ids[others], -(matrix[others] @ usable[query])))[:20]
        assert len(near) == len(order) == len(set(near))
        hits += len(set(near) & set(ids[others][order].tolist()))
    assert hits >= 0.9 * 20 * len(found)
