"""Benchmark decontamination: finds the words of documents that repeat passages of benchmark items.

A prefix-filtered set join in DataFrame operations. Every benchmark item is cut into windows of
``window_words`` consecutive words (an item with fewer words is one window). Words are put in a
global order of rarity. A document window can only equal a benchmark window if it holds that
window's rarest word, so this one word is all that has to be joined. Its place in the window gives the
only possible position in the document; bounds on position and length go first, then the words
themselves are compared.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: What separates words: every ASCII character but digits and letters.
BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"

#: Ends each document's words and is itself no word. The token table holds it too, so the join returns one row
#: for each document, with its number of words, without a second pass over the texts.
END = "\n"


def _words(text: Column) -> Column:
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), BETWEEN_WORDS), "")


def _lower(text: Column) -> Column:
    """Lower case for A to Z only."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def benchmark_windows(benchmark: DataFrame, item_id: str = "item_id", text: str = "text", window_words: int = 10) -> DataFrame:
    """One row for each distinct window: its words joined by spaces, their number, the rarest one
    (``token``, in full lower case) with its place, and the items that hold the window. Rarity is the number of
    items with the word; longer words count as rarer among equals."""
    items = benchmark.select(F.col(item_id).cast("string").alias("item_id"), _words(_lower(F.col(text))).alias("words")).where(F.size("words") > 0)
    spread = (items.groupBy("words").agg(F.collect_set("item_id").alias("items"))
              .withColumn("width", F.least(F.size("words"), F.lit(window_words)))
              .select("items", "width", "words", F.explode(F.sequence(F.lit(0), F.size("words") - F.col("width"))).alias("at"))
              .select("items", "width", F.slice("words", F.col("at") + 1, F.col("width")).alias("words")))
    windows = spread.groupBy("words", "width").agg(F.array_distinct(F.flatten(F.collect_list("items"))).alias("items"))
    words = windows.select("words", "width", "items", F.posexplode("words").alias("place", "word")).withColumn("token", F.lower("word"))
    rarity = (items.select("item_id", F.explode("words").alias("word")).select("item_id", F.lower("word").alias("token"))
              .distinct().groupBy("token").agg(F.count("*").alias("items_with")))
    order = Window.partitionBy("words").orderBy("items_with", F.length("token").desc(), "token", "place")
    return (words.join(rarity, "token").withColumn("rank", F.row_number().over(order)).where("rank = 1")
            .select("token", "place", "width", F.array_join("words", " ").alias("window"), "items"))


def contamination(docs: DataFrame, benchmark: DataFrame, doc_id: str = "doc_id", text: str = "text",
                  item_id: str = "item_id", item_text: str = "text", window_words: int = 10,
                  broadcast_windows: int = 1_000_000) -> DataFrame:
    """``(doc_id, n_words, hits, n_hit, item_ids)`` for every document row: the number of its words, the
    sorted positions of words inside benchmark windows, their number, and the items found, sorted as text.

    Words are runs of ASCII digits, letters and characters beyond ASCII, compared without regard to ASCII case. Null and
    empty texts have no words and no hits, null and empty items no windows; repeated rows each get their result. The windows are broadcast if there are at most ``broadcast_windows``
    (a few hundred bytes each); beyond that Spark chooses the join.
    """
    windows = benchmark_windows(benchmark, item_id, item_text, window_words)
    end = docs.sparkSession.createDataFrame([(END, 0, 0, "", [])], "token string, place int, width int, window string, items array<string>")
    if len(windows.select(F.lit(1)).head(1)) == 0 or windows.count() <= broadcast_windows:
        tokens = F.broadcast(windows.unionByName(end))
    else:
        tokens = windows.unionByName(end)
    words = docs.select(F.col(doc_id).alias("doc_id"), F.xxhash64(F.col(text)).alias("text_hash"), _words(F.col(text)).alias("words"))
    placed = words.select("doc_id", "text_hash", "words", F.posexplode(F.concat("words", F.array(F.lit(END)))).alias("position", "word"))
    start = F.col("position") - F.col("place")
    found = placed.join(tokens, (F.lower("word") == F.col("token")) & ((F.col("width") == 0) | (
        (start >= 0) & (start + F.col("width") <= F.size("words"))
        & (_lower(F.array_join(F.slice("words", F.greatest(start, F.lit(0)) + 1, F.col("width")), " ")) == F.col("window")))))
    hit = F.when(F.col("width") > 0, F.struct(start.alias("start"), "width"))
    grouped = found.groupBy("doc_id", "text_hash").agg(
        F.count(F.when(F.col("width") == 0, 1)).alias("rows"), F.max(F.when(F.col("width") == 0, F.col("position"))).alias("n_words"),
        F.collect_set(hit).alias("places"), F.collect_set(F.when(F.size("items") > 0, F.col("items"))).alias("items"))
    hits = F.array_sort(F.array_distinct(F.flatten(F.transform("places", lambda p: F.sequence(p.start, p.start + p.width - 1)))))
    return grouped.select("doc_id", F.col("n_words").cast("long").alias("n_words"), hits.alias("hits"),
                          F.array_sort(F.array_distinct(F.flatten("items"))).alias("item_ids"),
                          F.explode(F.sequence(F.lit(1), F.col("rows"))).alias("row")).select(
        "doc_id", "n_words", "hits", F.size("hits").cast("long").alias("n_hit"), "item_ids")
