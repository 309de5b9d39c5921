"""Lookups: tables clustered by two columns, and features as of each row's own date."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F
from tessera.operators.matching import _sharing_forms, names_within, nearest_names
from tessera.operators.retail import distinct_lines
from tessera.plans.clustered_lines import clustered_retail_table
from tessera.plans.consent_jobs import consent_events_with_tier
from tessera.session import run_folder
from tessera.sources.tables import read_table
from tests.conftest import data_root


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_clustered_table(spark, folder):
    root, path = os.path.join(data_root(), folder), run_folder(spark, "clustered_test")
    report = {r.filter_column: r for r in clustered_retail_table(spark, root, path=path).collect()}
    lines, stored = distinct_lines(read_table(spark, root, "retail_lines")), spark.read.parquet(path)
    assert stored.schema == lines.schema
    assert stored.exceptAll(lines).count() == lines.exceptAll(stored).count() == 0
    for column in ("id", "transaction_date"):
        files = stored.groupBy(F.col("_metadata.file_path")).agg(F.min(column), F.max(column)).collect()
        values = [r[0] for r in stored.select(column).distinct().collect() if r[0] is not None]
        held = sum(low is not None and low <= v <= high for _, low, high in files for v in values)
        row = report[column]
        assert (row.rows, row.filter_values, row.files) == (stored.count(), len(values), len(files))
        assert row.mean_share == pytest.approx(held / len(files) / len(values)) and row.mean_share <= 0.35
        assert row.files >= 64


def test_every_consent_event_keeps_one_row(spark, small_root):
    out = consent_events_with_tier(spark, small_root).cache()
    keys = out.select("itc_company_id", "consent_date", "customer_id", "conset_transaction_id")
    assert out.count() == keys.distinct().count() > 0
    assert out.filter("tier is not null").count() > 0 and out.filter("tier_date > consent_date").count() == 0


def test_names_in_a_catalogue_table(spark):
    names = spark.createDataFrame([("ABCDEF",), ("ABXDEF",), ("QUITE OTHER",), ("100%",), ("A_B",), ("",), (None,)], "name string")
    texts = spark.createDataFrame([("ABCDXF",), ("ZZ",), ("PAID 100% TO XABCDEFX",), ("AXB",), (None,), ("",)], "text string")
    assert {tuple(r) for r in nearest_names(texts, "text", names, "name").collect()} >= {("ABCDXF", "ABCDEF", 1)}
    assert {tuple(r) for r in names_within(texts, "text", names, "name").collect()} == {
        ("PAID 100% TO XABCDEFX", "100%"), ("PAID 100% TO XABCDEFX", "ABCDEF")}


def test_shortened_forms_are_not_broadcast(spark):
    # A few names have hundreds of times as many forms, which the planner does not foresee.
    names = spark.createDataFrame([("PASTA DENTAL",), ("CREMA DENTAL",)], "name string")
    texts = spark.createDataFrame([("PSTA DENTALL",), ("JARABE",)], "text string")
    pairs = _sharing_forms(texts, "text", names, "name", 2)
    assert pairs.count() == 1 and "Broadcast" not in pairs._jdf.queryExecution().executedPlan().toString()
    assert [tuple(r) for r in nearest_names(texts, "text", names, "name").collect()] == [("PSTA DENTALL", "PASTA DENTAL", 2)]
