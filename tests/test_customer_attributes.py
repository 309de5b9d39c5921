"""Customer attributes, linked people, source checks and the monthly run that stores snapshots."""

from __future__ import annotations

import datetime as dt

import pytest

from tessera.operators.quality import RunFailed
from tessera.plans import customer_attributes as ca
from tessera.plans import customer_attributes_sql as cas
from tessera.plans import customer_features as cf
from tessera.plans import family_links as fl
from tessera.plans import quality_profiles as qp

from tests.conftest import assert_same_rows, duck, rows_of_spark, rows_of_sql

CASES = [
    (cf.intent_flags_by_week, cas.INTENT_FLAGS_BY_WEEK),
    (ca.favorite_day_part, cas.FAVORITE_DAY_PART),
    (ca.penetration_rates, cas.PENETRATION_RATES),
    (ca.card_purchase_features, cas.CARD_PURCHASE_FEATURES),
    (ca.digital_activity_profile, cas.DIGITAL_ACTIVITY_PROFILE),
    (fl.linked_pair_profiles, cas.LINKED_PAIR_PROFILES),
    (fl.family_units, cas.FAMILY_UNITS),
]


@pytest.fixture(params=["small", "odd"])
def root(request, small_root, odd_root) -> str:
    return small_root if request.param == "small" else odd_root


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, root, job, sql):
    assert_same_rows(job(spark, root), duck(root), sql)


def test_channel_history_matches_sql_month_by_month(spark, root):
    wide = ca.channel_segment_history(spark, root)
    months = [c.removeprefix("total_") for c in wide.columns if c.startswith("total_")]
    assert len(months) == 13
    stack = ", ".join(f"'{m}', total_{m}, omni_{m}, digi_{m}, pres_{m}" for m in months)
    long = wide.selectExpr("id", f"stack({len(months)}, {stack}) as (month, total, omni, digi, pres)")
    assert_same_rows(long, duck(root), cas.CHANNEL_SEGMENT_HISTORY_ROWS)


def test_source_checks_match_sql_and_can_stop_a_run(spark, root, tmp_path):
    path = str(tmp_path / "checks")
    checks = qp.source_readiness_gate(spark, root, results_path=path)
    columns = ["rule_code", "rows_evaluated", "rows_affected", "integrity_status"]
    assert rows_of_spark(checks, columns) == rows_of_sql(duck(root), cas.SOURCE_READINESS, columns)
    with pytest.raises(RunFailed, match=r"retail_lines since 2027-01-30 \| no rows in product_feed since 2026-12-31"):
        qp.source_readiness_gate(spark, root, dt.date(2027, 1, 31), results_path=path, raise_on_stop=True)
    assert spark.read.parquet(path).count() == 2 * len(qp.SOURCE_CHECKS)


def test_monthly_run_stores_its_months_and_stops_without_sales(spark, small_root, tmp_path):
    path = str(tmp_path / "attributes")
    report = ca.monthly_attributes_run(spark, small_root, path=path).collect()
    assert [r.status for r in report] == ["SUCCESS"] * 6 + ["STOPPED"] * 3 + ["SKIPPED"] * 3
    assert all((r.rows_written > 0) == (r.status == "SUCCESS") for r in report)
    with pytest.raises(RunFailed):
        ca.monthly_attributes_run(spark, small_root, dt.date(2026, 7, 1), path=path, raise_on_failure=True)
    for r in report[:6]:
        stored = spark.read.parquet(f"{path}/{r.table_name}").filter(f"snapshot_month = '{r.run_month}'")
        assert stored.count() == r.rows_written
    july = spark.read.parquet(f"{path}/card_purchase_features").filter("snapshot_month = '2026-07-01'")
    assert_same_rows(july, duck(small_root), cas.CARD_PURCHASE_FEATURES)


def test_a_snapshot_with_a_repeated_key_is_not_published(spark, tmp_path):
    rows = spark.createDataFrame([("a", dt.date(2026, 7, 1))] * 2, "id string, snapshot_month date")
    with pytest.raises(ValueError, match="repeats a key"):
        ca.publish_snapshot(rows, str(tmp_path / "t"), ["id"])
    assert not (tmp_path / "t").exists()


def test_windows_become_rows_after_the_join(spark):
    lines = spark.createDataFrame([("a", "015", "t", dt.date(2026, 6, 3), 5)],
                                  "id string, itc_company_id string, transaction_ticket string, transaction_date date, amount int")
    out = ca.window_features(lines, dt.date(2026, 7, 1), [1, 3], ["015", "1015"])
    plan = out._jdf.queryExecution().optimizedPlan().toString()
    assert out.count() == 4 and "window_months" not in plan[plan.index("Join"):]
