"""The corpus pipeline end to end."""

from __future__ import annotations

import corpus_pipeline
from tessera.llm import jobs


def test_stages_keep_clean_documents_and_columns(spark, small_root):
    docs = spark.read.parquet(f"{small_root}/documents.parquet")
    columns, left = docs.columns, docs
    for name, stage in corpus_pipeline.STAGES[:-1]:
        before, left = left, stage(spark, left, small_root)
        left = left.cache()
        assert left.columns == columns
        assert left.select("doc_id").distinct().join(before, "doc_id", "left_anti").count() == 0
        if name == "near_duplicates":
            assert jobs.near_duplicates.near_duplicates(left, percent=80).filter("not kept").count() == 0
    tokens = corpus_pipeline.write_tokens(spark, left, small_root)
    assert sorted(r.doc_id for r in tokens.collect()) == sorted(r.doc_id for r in left.collect())
    assert left.count() > 100


def test_near_copies_and_repeated_rows_are_dropped(spark, small_root):
    words = [f"w{i}" for i in range(104)]
    near = ["other" if w in ("w50", "w93") else w for w in words]  # 90 of 110 runs of five words in common
    texts = [(1, words), (2, near), (3, words[::-1]), (3, words[::-1]), (None, ["x"]), (None, ["x"])]
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in texts], "doc_id long, text string")
    left = corpus_pipeline.drop_near_duplicates(spark, docs, small_root)
    assert sorted((r.doc_id or 0) for r in left.collect()) == [0, 0, 1, 3]


def test_one_id_with_two_texts_loses_neither(spark, small_root):
    a, b = "one two three four five six", "seven eight nine ten eleven twelve"
    rows = [(1, a), (3, a), (3, b), (5, b), (7, None), (7, None), (8, "")]
    left = corpus_pipeline.drop_near_duplicates(
        spark, spark.createDataFrame(rows, "doc_id long, text string"), small_root).collect()
    assert sorted(r.text for r in left if r.text) == [a, b]
    assert sorted(r.doc_id for r in left if not r.text) == [7, 8]


def test_stages_with_clashing_columns_odd_rows_and_no_rows(spark, odd_root):
    docs = spark.read.parquet(f"{odd_root}/documents.parquet").selectExpr(
        "*", "1 as copy", "2 as row", "3 as number", "0.9 as toxic", "'x' as spans", "'y' as key")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        left = stage(spark, docs, odd_root)
        assert left.columns == docs.columns and left.count() > 0
        assert stage(spark, docs.limit(0), odd_root).count() == 0


def test_run_returns_the_last_stage(spark, small_root):
    assert corpus_pipeline.run(spark, small_root).columns == ["doc_id", "start", "n_tokens", "ids_crc32"]
