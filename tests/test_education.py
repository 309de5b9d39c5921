"""The education run: its gate, its checks and its partitions."""

from __future__ import annotations

import datetime as dt

import pytest

from tessera.plans.education import LEVELS, check_levels, education_attribute_run
from tessera.session import run_folder
from tessera.sources.sinks import path_exists
from tests.conftest import rows_of_spark


def test_months_are_replaced_one_by_one(spark, small_root):
    target = run_folder(spark, "education_test")
    may = rows_of_spark(education_attribute_run(spark, small_root, dt.date(2026, 5, 1), path=target))
    for _ in range(2):
        june = rows_of_spark(education_attribute_run(spark, small_root, path=target))
    stored = spark.read.parquet(f"{target}/education").select("load_date", "id", "education")
    assert may and june and rows_of_spark(stored) == sorted(may + june)
    people, share = spark.read.parquet(f"{target}/coverage").filter("load_date = '2026-06-01'").select(
        "people", "with_level_pct").first()
    assert share == pytest.approx(100 * sum(r[2] != "Sin categoria" for r in june) / people)


def test_a_month_without_reports_writes_nothing(spark, small_root):
    target = run_folder(spark, "education_empty")
    with pytest.raises(ValueError, match="no education reports"):
        education_attribute_run(spark, small_root, dt.date(2026, 7, 1), path=target)
    assert not path_exists(spark, f"{target}/education")


@pytest.mark.parametrize("rows", [[("a", None)], [("a", "Other")], [("a", "Primaria"), ("a", "Primaria")]])
def test_faulty_tables_are_not_published(spark, rows):
    with pytest.raises(ValueError, match="nothing is published"):
        check_levels(spark.createDataFrame(rows, "id string, education string"), LEVELS)
