"""The daily retail job: monthly sales equal a full rebuild, reruns change nothing, gaps stop the run."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tessera.operators.quality import RunFailed
from tessera.plans import retail_daily
from tessera.plans.retail_reports import company_months
from tessera.session import run_folder
from tessera.sources.tables import read_table
from tests.conftest import rows_of_spark

D = dt.date


def test_monthly_table_equals_a_full_rebuild_after_each_day(spark, small_root):
    lines = read_table(spark, small_root, "retail_lines")
    path = run_folder(spark, "retail_test")
    report = retail_daily.retail_daily_run(spark, small_root, D(2026, 6, 27), D(2026, 6, 28), path).collect()
    rebuilt = company_months(lines.filter("process_date <= '2026-06-28'"))
    stored = retail_daily.monthly_sales(spark, lines, path)
    assert rows_of_spark(stored, rebuilt.columns) == rows_of_spark(rebuilt)
    assert [r.status for r in report] == ["SUCCESS"] * 2 and all(r.rows_read >= r.rows_written > 0 for r in report)
    assert report[-1].sales_total == rebuilt.agg(F.sum("amount")).first()[0]

    again = retail_daily.run_days(spark, lines, [D(2026, 6, 27)], path).first()
    assert (again.rows_written, again.groups_refreshed, again.sales_total) == (0, 0, report[-1].sales_total)
    assert rows_of_spark(retail_daily.monthly_sales(spark, lines, path), rebuilt.columns) == rows_of_spark(rebuilt)


def test_odd_rows(spark, odd_root):
    lines = read_table(spark, odd_root, "retail_lines")
    path = run_folder(spark, "retail_test")
    report = retail_daily.retail_daily_run(spark, odd_root, path=path).collect()
    loaded = [r.load_date for r in report if r.status == "SUCCESS"]
    rebuilt = company_months(lines.filter(F.col("process_date") <= F.lit(max(loaded, default=D(2026, 6, 23)))))
    assert rows_of_spark(retail_daily.monthly_sales(spark, lines, path), rebuilt.columns) == rows_of_spark(rebuilt)


def test_an_interrupted_load_and_a_gap_in_the_days(spark, small_root, monkeypatch):
    lines = read_table(spark, small_root, "retail_lines").filter("process_date <= '2026-06-02' and month(process_date) > 4")
    path, write = run_folder(spark, "retail_test"), retail_daily.write_table
    retail_daily.start_tables(lines.filter("process_date <= '2026-06-01'"), path)

    def broken(*args, **kwargs):
        raise OSError("made up for the test")

    monkeypatch.setattr(retail_daily, "write_table", broken)
    with pytest.raises(OSError):
        retail_daily.run_days(spark, lines, [D(2026, 6, 2)], path)
    monkeypatch.setattr(retail_daily, "write_table", write)
    days = [D(2026, 6, d) for d in (2, 3, 4, 5)]
    report = retail_daily.run_days(spark, lines, days, path).collect()
    assert [r.status for r in report] == ["SUCCESS", "SUCCESS", "STOPPED", "SKIPPED"]
    assert report[0].rows_written > 0 and len({r.sales_total for r in report}) == 1
    rebuilt = company_months(lines)
    assert rows_of_spark(retail_daily.monthly_sales(spark, lines, path), rebuilt.columns) == rows_of_spark(rebuilt)
    with pytest.raises(RunFailed):
        retail_daily.run_days(spark, lines, days[2:], path, raise_on_failure=True)
