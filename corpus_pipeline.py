"""Prepares a corpus for training: five stages from raw documents to a balanced mix.

Every stage is a function of (spark, docs, data_dir) that works on all documents its predecessor kept. ``run`` writes
each stage's result as Parquet in the shared work folder before the next one reads it, so a lost executor repeats one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plantpulse.llm import decontamination, language_id, queries, repeated_passages, simhash
from plantpulse.llm.frames import read
from plantpulse.session import new_run_dir

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def identify_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drops documents in which no language can be told: those without letters. Where the language is
    not stated, the one found is filled in."""
    net = language_id.train(docs)
    found = docs.withColumn("found", language_id.identify(net, F.col("text"))).where(F.col("found.lang") != language_id.UNDETERMINED)
    return found.withColumn("lang", F.coalesce("lang", "found.lang")).select(COLUMNS)


def _with_key(docs: DataFrame) -> DataFrame:
    """``docs`` with a ``row`` that is equal for equal ids and texts. Ids alone won't do: they may be null or stand for several texts."""
    return docs.select(COLUMNS).withColumn("row", F.xxhash64("doc_id", "text"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keeps one document of each group of near copies: the one with the smallest id. Documents without an id
    are members like any other and stay only if none of their group has one; of rows that repeat id and text, one stays."""
    docs = _with_key(docs)
    groups = simhash.near_duplicates(docs, "row").select(F.col("doc_id").alias("row"), "component_id").distinct()
    best = F.min(F.struct(F.col("doc_id").isNull().alias("unknown"), "doc_id", "row"))
    kept = docs.select("row", "doc_id").join(groups, "row").groupBy("component_id").agg(best.alias("kept")).select("kept.row")
    return docs.dropDuplicates(["row"]).join(kept, "row", "left_semi").select(COLUMNS)


def remove_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cuts passages that stand earlier in the corpus; a document of which nothing is left goes."""
    cut = repeated_passages.repeated_passages(docs.select(COLUMNS))
    kept = F.coalesce(F.col("cut.kept").cast("string"), F.lit(""))
    return (cut.withColumn("cut", repeated_passages.without(F.col("text"), F.col("repeats"), whole_characters=True))
            .withColumn("text", kept).where("trim(text) != ''").withColumn("n_chars", F.length("text").cast("long")).select(COLUMNS))


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drops documents that repeat ten or more consecutive words of a benchmark item."""
    docs = _with_key(docs)
    found = decontamination.contamination(docs, read(spark, data_dir, "benchmark"), "row").where("n_hit > 0").select(F.col("doc_id").alias("row")).distinct()
    return docs.join(found, "row", "left_anti").select(COLUMNS)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Draws documents so that sources, languages and topics come near their target shares.
    Each drawn document comes once, with the number of times to use it in ``draws``."""
    return queries.mix_documents(docs).where("drawn")


STAGES = [
    ("language identification", identify_languages),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", remove_repeated_passages),
    ("benchmark decontamination", drop_contaminated),
    ("source mix", mix_sources),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Applies all stages to the ``documents`` in ``data_dir`` and returns what the last one wrote."""
    docs = read(spark, data_dir, "documents")
    folder = new_run_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
