from plantpulse.llm import licenses

SCHEMA = "doc_id long, text string, row string, n_words string"


def test_phrases_notices_and_odd_rows(spark):
    notice = licenses.NOTICES[0][0]
    changed = notice.replace("charge to any", "charge, to absolutely any").replace("documentation", "docs")
    texts = [None, "", "mit", "the MIT License. mit\nlicense", "mit x license", notice.upper(), "a b " + changed, " ".join(notice.split()[:7]),
             "été mit license " + "word " * 50_000 + "gnu General-Public LICENSE", "mit license"]
    docs = spark.createDataFrame([(i, t, "", "") for i, t in enumerate(texts)] + [(9, "mit license", "", "")], SCHEMA)
    rows = licenses.scan(docs).collect()
    assert len(rows) == len(texts) + 1
    got = {r.doc_id: sorted((s.label, s.start, s.end) for s in r.spans) for r in rows}
    assert got[0] == got[1] == got[2] == got[4] == got[7] == []
    assert got[3] == [("mit", 1, 3), ("mit", 3, 5)] and got[9] == [("mit", 0, 2)]
    assert got[5] == [("mit", 0, len(notice.split()))]
    assert got[6] == [("mit", 2, 2 + len(changed.split()))] or [g[0] for g in got[6]] == ["mit"]
    assert got[8] == [("gpl", 50_004, 50_007), ("mit", 1, 3)]
    assert {r.n_words for r in rows if r.doc_id == 8} == {50_007}
    assert licenses.scan(docs.limit(0)).collect() == []
