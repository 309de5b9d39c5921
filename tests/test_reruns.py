"""Jobs run twice, days that arrive in parts, and tables without rows."""

from __future__ import annotations

import datetime as dt
import glob

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tessera.operators.consent import STORED_EVENT_SCHEMA, read_events
from tessera.operators.recommend import score_segments, train_segment_models
from tessera.plans import cards_products, consent_jobs, quality_profiles
from tessera.sources.sinks import write_table


def test_product_versions_are_stored_once(spark, small_root, tmp_path):
    path = str(tmp_path / "history")
    first = cards_products.product_master_versions(spark, small_root, path).collect()
    assert sorted(first) == sorted(cards_products.product_master_versions(spark, small_root, path).collect())
    assert len(first) == spark.read.parquet(path).count()


def test_quality_scores_return_one_run_and_keep_all(spark, small_root, tmp_path):
    path = str(tmp_path / "results")
    runs = [quality_profiles.retail_quality_scores(spark, small_root, results_path=path).collect() for _ in range(2)]
    assert len(runs[0]) == len(runs[1]) == len({r.dq_config_id for r in runs[1]})
    scores = consent_jobs.consent_event_quality(spark, small_root, results_path=path).count()
    assert spark.read.parquet(path).count() == 2 * len(runs[0]) + scores


def test_an_empty_table_has_a_profile_row_per_column(spark, small_root, tmp_path):
    lines = spark.read.parquet(f"{small_root}/retail_lines.parquet")
    lines.limit(0).write.parquet(str(tmp_path / "retail_lines.parquet"))
    rows = quality_profiles.profile_columns(spark, str(tmp_path)).collect()
    assert {r.column_name for r in rows} == set(lines.columns)
    assert all((r.rows, r.null_count, r.null_pct, r.distinct_count) == (0, 0, 0.0, 0) for r in rows)


def test_partitioned_files_keep_their_order(spark, tmp_path):
    rows = spark.range(3000).select((F.col("id") % 3).alias("part"), F.xxhash64("id").alias("key"))
    write_table(rows, str(tmp_path / "t"), partition_by=["part"], sort_by=["key"])
    files = glob.glob(f"{tmp_path}/t/part=*/*.parquet")
    assert len(files) >= 3
    for file in files:
        keys = pq.ParquetFile(file).read().column("key").to_pylist()
        assert keys == sorted(keys)


def test_a_path_without_a_file_date_stops_the_load(spark, small_root):
    landing = spark.read.parquet(f"{small_root}/consent_landing.parquet").withColumn("file_name", F.lit("inbox/a.txt"))
    identity = spark.read.parquet(f"{small_root}/party_identity.parquet")
    with pytest.raises(Exception, match="no file date"):
        consent_jobs.cons.consent_batches(landing, identity).select(STORED_EVENT_SCHEMA.fieldNames()).collect()


def test_every_item_of_a_segment_is_scored(spark, tmp_path):
    """The best blend of preference and popularity may lead neither list, so nothing is short-listed."""
    from pyspark.ml.recommendation import ALSModel

    rows = [("s", u, i, float(1 + (u * 7 + i * 3) % 5)) for u in range(12) for i in range(30) if (u + i) % 3]
    data = spark.createDataFrame(rows, "segment string, user int, item int, rating float")
    paths = train_segment_models(data, ["s"], str(tmp_path / "models"), rank=3, max_iter=3)
    users = data.select("user", "segment").distinct()
    got = {(r.user, r.rank): r.score for r in score_segments(spark, users, paths, 3).collect()}
    model = ALSModel.load(f"{paths['s']}/als")
    popular = {r.item: r.popularity for r in spark.read.parquet(f"{paths['s']}/popularity").collect()}
    pairs = data.select("user").distinct().crossJoin(data.select("item").distinct())
    scores: dict[int, list[float]] = {}
    for r in model.transform(pairs).collect():
        scores.setdefault(r.user, []).append(0.5 * r.prediction + 0.5 * popular[r.item])
    want = {(u, n + 1): s for u, all_ in scores.items() for n, s in enumerate(sorted(all_, reverse=True)[:3])}
    assert got == pytest.approx(want, abs=1e-5)
