"""Numbers in place of repeated texts.

Readings repeat the texts of few sensors over very many rows.  Jobs that shuffle
or sort whole readings do so with numbers and look the texts up afterwards.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.text import norm
from ..session import work_root
from .enrich import broadcast_if_small

SERIES = ("plant", "type", "tag")


def coded(df: DataFrame, names: tuple[str, ...] = SERIES, **parts: tuple[str, ...]) -> tuple[DataFrame, DataFrame]:
    """``df`` with two numbers instead of its text columns ``names``, and the
    table ``(_text, _series, *names)`` of the texts.

    ``_text`` stands for the exact texts, ``_series`` for all that are equal but
    for case and trailing spaces; NULL is a text of its own.  Both numbers are in
    the order of the texts without case and trailing spaces, NULLs first.  Each of
    ``parts`` adds such a number for only some of the columns; it keeps that order
    if they are the first ones."""
    work_root(df.sparkSession)
    found = (df.select(*names).distinct().sort(*[norm(n) for n in names], *names)
             .withColumn("_text", F.monotonically_increasing_id()).checkpoint())
    numbers = {number: F.min("_text").over(Window.partitionBy(*[norm(n) for n in of]))
               for number, of in {"_series": names, **parts}.items()}
    texts = found.withColumns(numbers).checkpoint()
    keys = broadcast_if_small(texts.withColumnsRenamed({n: f"_of_{n}" for n in names}))
    matches = reduce(and_, [F.col(n).eqNullSafe(F.col(f"_of_{n}")) for n in names])
    return df.join(keys, matches).drop(*names, *[f"_of_{n}" for n in names]), texts


def with_texts(df: DataFrame, texts: DataFrame) -> DataFrame:
    """``df`` with the text columns that its ``_text`` stands for."""
    return df.join(broadcast_if_small(texts.drop("_series")), "_text")
