import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, row string"


def made_up(spark, rows):
    return spark.createDataFrame([(i, t, "en", "web", len(t or ""), "clash") for i, t in rows], SCHEMA)


def kept(docs):
    assert docs.columns == corpus_pipeline.COLUMNS
    return sorted(((r.doc_id, r.text) for r in docs.collect()), key=str)


def test_one_of_each_group_stays_whatever_its_id(spark):
    rows = [(3, "one text of some words"), (2, "one text of some words"), (None, "one text of some words"), (None, "nobody else says this at all"),
            (None, "nobody else says this at all"), (7, "repeated row with an id"), (7, "repeated row with an id"), (7, "the same id for quite another text")]
    found = kept(corpus_pipeline.drop_near_duplicates(spark, made_up(spark, rows), ""))
    assert found == sorted({rows[i] for i in (1, 3, 5, 7)}, key=str)


def test_contaminated_documents_go_whatever_their_id(spark, tmp_path):
    item = "which of these ten or more words stand in the benchmark too"
    spark.createDataFrame([("q1", item)], "item_id string, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    rows = [(None, f"so {item}"), (None, "clean"), (4, item), (4, "clean as well"), (5, None)]
    assert kept(corpus_pipeline.drop_contaminated(spark, made_up(spark, rows), str(tmp_path))) == sorted([rows[1], rows[3], rows[4]], key=str)


def test_all_stages(spark, odd_dir, tmp_path):
    """Every tenth document loses its id, and another tenth comes twice."""
    docs = spark.read.parquet(f"{odd_dir}/documents.parquet")
    changed = docs.selectExpr("if(doc_id % 10 = 0, null, doc_id) as doc_id", "text", "lang", "source", "n_chars")
    changed.unionByName(docs.where("doc_id % 10 = 1")).write.parquet(f"{tmp_path}/documents.parquet")
    spark.read.parquet(f"{odd_dir}/benchmark.parquet").write.parquet(f"{tmp_path}/benchmark.parquet")
    found = corpus_pipeline.run(spark, str(tmp_path)).collect()
    ids = [r.doc_id for r in found if r.doc_id is not None]
    assert len(ids) == len(set(ids)) and len(ids) < len(found)
    assert all(r.draws > 0 and r.text.strip() for r in found)
