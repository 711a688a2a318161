import pytest

from plantpulse.llm import warc

SCHEMA = "page_id long, url string, html string, at string"


@pytest.mark.parametrize("split", ["128m", "700"])
def test_round_trip(spark, tmp_path, split):
    inner = f"{warc.MAGIC}WARC-Type: response\r\nContent-Length: 5\r\n\r\nhello{warc.BLANK}"
    html = [None, "", "a", "\r\n\r\n", "page " * 40, "page " * 40, inner, "x" + inner * 3 + warc.MAGIC, warc.MAGIC, "é日\x00" * 50, inner * 20, "long " * 50_000, "page " * 40]
    pages = spark.createDataFrame([(i, f"http://a b/{i}" if i else None, h, "") for i, h in enumerate(html)], SCHEMA)
    warc.write(pages.coalesce(2), str(tmp_path / "a"))
    spark.conf.set("spark.sql.files.maxPartitionBytes", split)
    try:
        records = warc.read(spark, str(tmp_path / "a"))
        # A cluster may grow or shrink between reading and the result.
        spark.conf.set("spark.sql.leafNodeDefaultParallelism", "3")
        got = {int(warc_id.split(":")[-1][:-1]): r for r in records.collect() for warc_id in [r.record_id]}
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
        spark.conf.unset("spark.sql.leafNodeDefaultParallelism")
    assert sorted(got) == list(range(len(html)))
    for i, h in enumerate(html):
        again = i in (5, 12)
        assert bytes(got[i].payload) == (b"" if again else (h or "").encode()), i
        assert got[i].record_type == ("revisit" if again else "response")
        assert got[i].refers_to == ("<urn:page:4>" if again else None)
    assert got[0].url is None and got[1].url == "http://a%20b/1"


def test_no_pages(spark, tmp_path):
    warc.write(spark.createDataFrame([], SCHEMA), str(tmp_path / "a"))
    assert warc.read(spark, str(tmp_path / "a")).collect() == []


def test_pages_without_an_id_come_back(spark, tmp_path):
    rows = [(None, "u", "page " * 40, ""), (1, "v", "page " * 40, ""), (None, "w", "page " * 40, ""), (2, "x", "page " * 40, "")]
    warc.write(spark.createDataFrame(rows, SCHEMA), str(tmp_path / "a"))
    from pyspark.sql import functions as F
    found = warc.read(spark, str(tmp_path / "a")).select("url", warc.page_of(F.col("record_id")), warc.page_of(F.col("refers_to")), F.length("payload"))
    assert sorted(map(tuple, found.collect())) == [("u", None, None, 200), ("v", "1", None, 200), ("w", None, None, 200), ("x", "2", "1", 0)]
