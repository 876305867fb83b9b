"""The corpus pipeline over a few made-up documents with nulls, copies and an extra column."""

from corpus_pipeline import STAGES, run


def test_stages_keep_columns_and_one_of_each_group(spark, tmp_path):
    text = " ".join(f"word{i}" for i in range(80))
    rows = [(1, text), (2, text), (3, text + " more"), (4, "quite another text"), (5, None), (None, "without an id"), (4, "quite another text")]
    spark.createDataFrame([(i, t, "en", 1) for i, t in rows], "doc_id bigint, text string, lang string, digest int").write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(i, 1) for i in range(9)], "doc_id bigint, quality int").write.parquet(str(tmp_path / "labels.parquet"))
    docs = spark.read.parquet(str(tmp_path / "documents.parquet"))
    for _, stage in STAGES[:-1]:
        columns, docs = docs.columns, stage(spark, docs, str(tmp_path))
        assert docs.columns == columns
    assert {r.doc_id for r in run(spark, str(tmp_path)).collect()} == {r.doc_id for r in docs.collect()}
    assert docs.count() == 4
