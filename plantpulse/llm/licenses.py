"""License notices in documents, by diagonal voting.

Every word k-gram of a document that also stands in a template votes for the template at an offset, its
diagonal. Neighbouring diagonals are merged, as a few words may be missing or added, and a span counts if enough of the
template's k-grams are found in it. Phrases of a few words are templates that must be found whole.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .frames import LOWER, WORD_BYTES, checkpointed, mixed, pieces, prefix_sums, span_hashes, words_of

#: Phrases that name a license.
PHRASES = [("mit license", "mit"), ("apache license", "apache"), ("general public license", "gpl")]

#: Openings of common license notices.
NOTICES = [
    ("permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files", "mit"),
    ("unless required by applicable law or agreed to in writing software distributed under the license is distributed on an as is basis", "apache"),
    ("this program is free software you can redistribute it and or modify it under the terms of the gnu general public license", "gpl"),
    ("redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met", "bsd"),
    ("permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted", "isc"),
    ("this source code form is subject to the terms of the mozilla public license", "mpl"),
    ("this work is licensed under a creative commons attribution", "cc-by"),
    ("this is free and unencumbered software released into the public domain", "unlicense"),
]
LONGEST_GRAM = 4


def _grams(sizes: list[int], known: np.ndarray):
    """The k-grams of texts whose hashes are among ``known``, as words joined by spaces, with the place of their first word."""
    marks = np.zeros(1 << 16, bool)
    marks[known >> np.uint64(48)] = True

    @F.arrow_udf("struct<n_words long, grams array<struct<gram string, at long>>>")
    def found(texts: pa.Array) -> pa.Array:
        out = []
        for _, data, offsets in pieces(texts):
            data = LOWER[data]
            start, end, count = words_of(data, offsets, WORD_BYTES)
            words = span_hashes(prefix_sums(data), start, end)
            text = np.repeat(np.arange(len(count)), count)
            grams = [[] for _ in count]
            for size in sizes:
                n = len(words) - size + 1
                if n <= 0:
                    continue
                code = words[:n]
                for i in range(1, size):
                    code = mixed(code + words[i:n + i])
                at = np.flatnonzero(marks[code >> np.uint64(48)])
                at = at[np.isin(code[at], known) & (text[at] == text[at + size - 1])]
                for i in at:
                    gram = b" ".join(data[start[j]:end[j]].tobytes() for j in range(i, i + size)).decode()
                    grams[text[i]].append({"gram": gram, "at": int(i - (np.searchsorted(text, text[i])))})
            out.extend({"n_words": int(n), "grams": g} for n, g in zip(count, grams))
        return pa.array(out, pa.struct([("n_words", pa.int64()), ("grams", pa.list_(pa.struct([("gram", pa.string()), ("at", pa.int64())])))]))

    return found


def _template_grams(templates: list[tuple[str, str]]) -> list[tuple[str, int, int, int, str]]:
    """(gram, its place, template, number of the template's grams, label)"""
    rows = []
    for number, (template, label) in enumerate(templates):
        words = template.split()
        size = min(LONGEST_GRAM, len(words))
        rows += [(" ".join(words[i:i + size]), i, number, len(words) - size + 1, label) for i in range(len(words) - size + 1)]
    return rows


def scan(docs: DataFrame, templates: list[tuple[str, str]] | None = None, doc_id: str = "doc_id", text: str = "text",
         least_share: float = 0.5, drift: int = 3) -> DataFrame:
    """``(doc_id, n_words, spans)`` for every row: an array of ``template`` (its number), ``label``, ``start`` and ``end`` (in words) and ``share``, the
    part of the template's k-grams found; in no order, empty where nothing is found.

    ``templates`` are pairs of lower-case words joined by spaces and a label. Offsets up to ``drift`` apart belong to one span if it is no longer than the template allows.
    Null texts are empty; repeated rows each get their result.
    """
    spark = docs.sparkSession
    rows = _template_grams(PHRASES + NOTICES if templates is None else templates)
    known, sizes = [], sorted({len(r[0].split()) for r in rows})
    for gram in {r[0] for r in rows}:
        data = np.frombuffer(gram.encode(), np.uint8)
        start, end, _ = words_of(data, np.array([0, len(data)]), WORD_BYTES)
        words = span_hashes(prefix_sums(data), start, end)
        code = words[:1]
        for i in range(1, len(words)):
            code = mixed(code + words[i:i + 1])
        known.append(code[0])
    marked = checkpointed(docs.select(F.col(doc_id).alias("doc_id"), _grams(sizes, np.array(known, np.uint64))(F.col(text)).alias("found"))
                          .select("doc_id", "found.n_words", "found.grams")).withColumn("row", F.monotonically_increasing_id())
    places = F.broadcast(spark.createDataFrame(rows, "gram string, place long, template int, grams_in long, label string"))
    votes = (marked.select("row", F.explode("grams").alias("g")).select("row", "g.gram", "g.at").join(places, "gram")
             .groupBy("row", "template", "label", "grams_in", (F.col("at") - F.col("place")).alias("diagonal"))
             .agg(F.min("at").alias("start"), F.max("at").alias("last"), F.collect_set("place").alias("places")))
    order = Window.partitionBy("row", "template").orderBy("diagonal")
    apart = (F.col("grams_in") == 1) | (F.col("diagonal") - F.lag("diagonal").over(order) > drift)
    spans = (votes.withColumn("apart", F.coalesce(apart, F.lit(True)).cast("int"))
             .withColumn("span", F.sum("apart").over(order))
             .groupBy("row", "template", "label", "grams_in", "span")
             .agg(F.min("start").alias("start"), F.max("last").alias("last"), F.size(F.array_distinct(F.flatten(F.collect_list("places")))).alias("hits"))
             .withColumn("share", F.col("hits") / F.col("grams_in")).where(F.col("share") >= least_share))
    words_in = F.element_at(F.array(*(F.lit(min(LONGEST_GRAM, len(t.split()))) for t, _ in (PHRASES + NOTICES if templates is None else templates))), F.col("template") + 1)
    listed = spans.groupBy("row").agg(F.collect_list(F.struct("template", "label", "start", (F.col("last") + words_in).alias("end"), "share")).alias("spans"))
    return marked.join(listed, "row", "left").select("doc_id", "n_words", F.coalesce("spans", F.array()).alias("spans"))
