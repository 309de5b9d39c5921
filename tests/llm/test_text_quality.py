"""The quality model on labels it did not see, and on odd texts."""

from __future__ import annotations

import os

import numpy as np

from tessera.llm import jobs
from tessera.llm.text_quality import FEATURES, boost_tables, features_of, fit_quality, line_tree, plane_tree, score_quality
from tests.conftest import data_root


def test_held_out_labels(spark):
    root = os.path.join(data_root(), "sf0.01")
    labels = {r.doc_id: r.quality for r in spark.read.parquet(f"{root}/labels.parquet").collect()}
    rows = [r for r in jobs.document_quality(spark, root).collect() if r.held_out and r.doc_id in labels]
    assert {labels[r.doc_id] for r in rows} == {0, 1}
    assert sum(r.predicted == labels[r.doc_id] for r in rows) >= 0.95 * len(rows)


def test_pairs_explain_what_single_features_cannot():
    values = np.random.default_rng(1).random((4000, 3))
    y = ((values[:, 0] > 0.5) != (values[:, 1] > 0.5)).astype(float)
    right = {pairs: ((boost_tables(values[:3000], y[:3000], rounds=40, pairs=pairs).score(values[3000:]) > 0.5)
                     == y[3000:]).mean() for pairs in (0, 1)}
    assert right[0] < 0.7 and right[1] > 0.93


def test_trees_find_the_best_cuts():
    many = np.full(6, 1e-9)
    assert np.allclose(line_tree(np.array([4.0, 4, -4, -4, 8, 8]), many), [8, 8, -8, -8, 16, 16])
    crossed = np.where(np.add.outer(np.arange(5) > 1, np.arange(4) > 2) % 2, 1.0, -1.0)
    step = plane_tree(crossed, np.abs(crossed))
    assert (np.sign(step) == np.sign(crossed)).all()


def test_odd_rows(spark):
    docs = spark.createDataFrame([(1, "good words here", 5.0), (1, "good words here", 5.0), (2, None, 0.0), (3, "", 0.0),
                                  (None, "é\x00 ##" * 50_000, 1.0)], "doc_id long, text string, score double")
    labels = spark.createDataFrame([(1, 1, "a"), (2, 0, "b"), (3, None, "c"), (None, 1, "d")],
                                   "doc_id long, quality int, text string")
    scores = score_quality(docs, fit_quality(docs, labels)).collect()
    assert len(scores) == 5 and all(0 <= r.score <= 1 for r in scores)
    assert len({r.score for r in scores if r.doc_id == 1}) == 1
    assert {r.score for r in score_quality(docs, fit_quality(docs, labels.limit(0))).collect()} == {0.5}
    assert score_quality(docs.limit(0), fit_quality(docs.limit(0), labels)).collect() == []
    assert len(features_of(None)) == len(FEATURES)
