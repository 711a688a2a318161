"""The text operators applied to a folder of Parquet tables, as functions of (spark, data_dir)."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import new_run_dir
from . import decontamination, language_id, licenses, mixing, neighbours, ngram_scores, phrases, prefix_trie, quality, repeated_lines, repeated_passages, simhash, warc
from .frames import checkpointed, read


def simhash_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's SimHash fingerprint and the smallest document id of its near copies."""
    return simhash.near_duplicates(read(spark, data_dir, "documents"))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's words that repeat ten or more consecutive words of a benchmark item."""
    found = decontamination.contamination(read(spark, data_dir, "documents"), read(spark, data_dir, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"),
                        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's language, learned from three quarters of the labelled documents."""
    docs = read(spark, data_dir, "documents").withColumn("held_out", _fold(F.col("doc_id"), 4) == 2)
    net = language_id.train(docs.where("not held_out"))
    return (docs.select("doc_id", "held_out", language_id.identify(net, F.col("text")).alias("found"))
            .select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's quality score, learned from two thirds of the quality labels."""
    docs = read(spark, data_dir, "documents")
    ranker = quality.train(docs, read(spark, data_dir, "labels").where(_fold(F.col("doc_id"), 3) != 1))
    return (docs.select("doc_id", (_fold(F.col("doc_id"), 3) == 1).alias("held_out"), quality.score(ranker, F.col("text")).alias("score"))
            .withColumn("predicted", (F.col("score") >= 0.5).cast("int")))


def passages_removed(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of each document without the passages of 100 bytes or more that stand earlier."""
    docs = repeated_passages.repeated_passages(read(spark, data_dir, "documents").select("doc_id", "text"))
    cut = docs.select("doc_id", F.octet_length(F.coalesce("text", F.lit(""))).cast("long").alias("n_bytes"),
                      repeated_passages.without(F.col("text"), F.col("repeats")).alias("cut"))
    return cut.select("doc_id", "n_bytes", (F.col("n_bytes") - F.octet_length("cut.kept")).alias("n_removed"),
                      F.size("cut.spans").cast("long").alias("n_spans"), F.sha2("cut.kept", 256).alias("kept_sha256"))


#: Target shares of the words by language, where others keep at least the share they have, and the largest share of any source.
LANGUAGE_SHARES = {"en": 0.55, "de": 0.15, "fr": 0.15, "es": 0.15}
LARGEST_SOURCE = 0.2
TOPICS = 8


def mix_documents(docs: DataFrame) -> DataFrame:
    """Documents with their topic, number of words and how often they are drawn. Columns of theirs with these names are replaced."""
    docs = docs.drop("found", "topic", "words")
    topics = mixing.find_topics(docs, topics=TOPICS)
    marked = docs.withColumn("found", mixing.topic_and_words(topics, F.col("text"), F.col("lang"))).select(*docs.columns, "found.topic", "found.words")
    return mixing.mix(marked, {"source": LARGEST_SOURCE, "lang": LANGUAGE_SHARES, "topic": range(TOPICS)}, "words")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's calibrated probability and how often the mix to target shares draws it."""
    return mix_documents(read(spark, data_dir, "documents")).select("doc_id", "source", "lang", "topic", "words", "probability", "drawn", "draws")


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's license names and notices."""
    found = licenses.scan(read(spark, data_dir, "documents"))
    named = F.filter("spans", lambda s: s.template < len(licenses.PHRASES))
    labels = lambda spans: F.array_join(F.array_sort(F.array_distinct(F.transform(spans, lambda s: s.label))), ",")
    starts = F.transform(named, lambda s: s.start)
    return found.select("doc_id", "n_words", F.size(named).cast("long").alias("n_base"), F.array_min(starts).alias("first_word"), F.array_max(starts).alias("last_word"),
                        labels(named).alias("base_labels"), labels(F.col("spans")).alias("labels"),
                        F.coalesce(F.array_max(F.transform("spans", lambda s: s.share)), F.lit(0.0)).alias("score"))


def page_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """All pages written as web archives and read back: size and digest of each page and the page it repeats."""
    path = new_run_dir(spark, "warc")
    warc.write(read(spark, data_dir, "pages"), path)
    records = checkpointed(warc.read(spark, path).select(
        warc.page_of(F.col("record_id")).cast("long").alias("page_id"), F.octet_length("payload").cast("long").alias("payload_bytes"),
        F.sha2("payload", 256).alias("payload_digest"), "record_type", warc.page_of(F.col("refers_to")).cast("long").alias("refers_to")))
    stored = records.where("record_type = 'response'").select(F.col("page_id").alias("refers_to"), "payload_bytes", "payload_digest")
    again = records.where("refers_to is not null").drop("payload_bytes", "payload_digest").join(stored, "refers_to")
    return records.where("refers_to is null").unionByName(again)


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's mean log score for a word under the bigram model of the whole corpus."""
    found = ngram_scores.score(read(spark, data_dir, "documents"))
    return found.withColumn("mean_log_score", F.when(F.col("words") > 0, F.col("log_score") / F.col("words")))


def lines_removed(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of each document without the lines that an earlier document has."""
    docs = read(spark, data_dir, "documents").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    found = repeated_lines.repeated_lines(docs)
    joined = docs.withColumn("version", repeated_lines.version_of(F.col("text"))).join(found, ["doc_id", "version"], "left")
    n_lines = F.length("text") - F.length(F.replace("text", F.lit("\n"), F.lit(""))) + 1
    return joined.select("doc_id", n_lines.cast("long").alias("n_lines"), F.coalesce("n_dropped", F.lit(0)).cast("long").alias("n_dropped"),
                         F.sha2(repeated_lines.kept_lines(F.col("text"), F.col("keep")).cast("binary"), 256).alias("kept_sha256"))


def collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2,000 strongest phrases of each language."""
    return phrases.strongest(phrases.phrases(read(spark, data_dir, "documents")), 2000)


def conversation_trie(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """Every node of the trie of conversations, with a digest of the conversations that end at it."""
    trie = prefix_trie.prefix_trie(turns, conversations)
    ends = (trie.ends.select("node", F.col("conv_id").cast("long").alias("conv_id")).repartition("node").sortWithinPartitions("node", "conv_id")
            .mapInArrow(_id_digests, "node long, ends_sha256 string"))
    return trie.nodes.join(ends, "node", "left").drop("node").fillna(hashlib.sha256().hexdigest(), "ends_sha256")


def _id_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of the comma-joined ids of each node, from sorted rows; a node's ids are never held together."""
    open_node, digest = None, None
    for batch in batches:
        nodes, ids = np.asarray(batch.column(0)), batch.column(1).to_pylist()
        starts = [*np.flatnonzero(np.diff(nodes, prepend=-1)).tolist(), len(nodes)]
        done = []
        for start, end in zip(starts, starts[1:]):
            text = ",".join(map(str, ids[start:end])).encode()
            if nodes[start] == open_node:
                digest.update(b"," + text)
                continue
            if digest:
                done.append((open_node, digest.hexdigest()))
            open_node, digest = nodes[start], hashlib.sha256(text)
        yield pa.record_batch([pa.array([n for n, _ in done], pa.int64()), pa.array([d for _, d in done], pa.string())], ["node", "ends_sha256"])
    if digest:
        yield pa.record_batch([pa.array([open_node], pa.int64()), pa.array([digest.hexdigest()])], ["node", "ends_sha256"])


def vector_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest vectors of every vector whose id is divisible by 20."""
    return neighbours.nearest(read(spark, data_dir, "embeddings"), "vec_id % 20 = 0")


def _fold(doc_id: Column, folds: int) -> Column:
    """The fold of a document, by the CRC-32 of its id as text."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % folds, F.lit(0))
