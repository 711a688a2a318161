import re

import pytest
from pyspark.sql import functions as F

from plantpulse.llm.repeated_lines import kept_lines, repeated_lines, version_of

from .ranges import many_tasks

BLANK = " \t\n\x0b\x0c\r"
SCHEMA = "doc_id long, text string, version string, hash long"


def lowered(text):
    return re.sub("[A-Z]+", lambda found: found.group().lower(), text)


def without_later(rows, least=10):
    """The texts left, line by line; ids sort with null first."""
    rank = lambda i: (i is not None, i or 0)
    first = {}
    for i, text in rows:
        for line in (text or "").split("\n"):
            key = lowered(line.strip(BLANK))
            first[key] = min(first.get(key, rank(i)), rank(i))
    stays = lambda i, key: len(key) < least or first[key] == rank(i)
    return [(i, "\n".join(x for x in (text or "").split("\n") if stays(i, lowered(x.strip(BLANK))))) for i, text in rows]


def kept(docs):
    # The clashing columns must not matter.
    found = repeated_lines(docs).withColumnRenamed("doc_id", "id")
    same = F.col("doc_id").eqNullSafe(F.col("id")) & (version_of(F.col("text")) == found.version)
    joined = docs.drop("version").join(found, same, "left")
    return [(r[0], r[1] or "") for r in joined.select("doc_id", kept_lines(F.col("text"), F.col("keep"))).collect()]


def rows_of(texts):
    return [(i, text, "x", 1) for i, text in texts]


@pytest.mark.parametrize("spread", [False, True])
def test_same_as_line_by_line(spark, spread):
    common = "this line stands in every document"
    texts = [(i, "\n".join([f"only here {i} ever", f"\t {common.upper()} ", "short", common, "", f"shared by some {i % 7}\r", "Ünïcode é"])) for i in range(300)]
    texts += [(900, None), (901, ""), (902, "\n"), (903, "\n\n" + common), (904, common + "\n"), (905, "word " * 50_000 + "\n" + common), (906, "ÀÀÀÀÀÀÀÀÀ\nÀÀÀÀÀÀÀÀÀÀ"),
              (907, "ÀÀÀÀÀÀÀÀÀ\nÀÀÀÀÀÀÀÀÀÀ\nààààààààààà"), (None, common + "\nno id at all")]
    docs = spark.createDataFrame(rows_of(texts), SCHEMA).repartition(5)
    if spread:
        with many_tasks(spark):
            found = kept(docs)
    else:
        found = kept(docs)
    assert sorted(found, key=str) == sorted(without_later(texts), key=str)


def test_repeated_rows_and_ids(spark):
    texts = [(2, "a line of some length\nx"), (2, "a line of some length\nx"), (2, "another text, same id\na line of some length"), (3, "a line of some length\nx")]
    found = kept(spark.createDataFrame(rows_of(texts), SCHEMA))
    assert sorted(found) == sorted([*texts[:3], (3, "x")])


def test_no_documents(spark):
    assert repeated_lines(spark.createDataFrame([], SCHEMA)).count() == 0
