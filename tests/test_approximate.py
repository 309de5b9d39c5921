"""Jobs whose results are approximate or sampled: checked against exact values and their laws."""

from __future__ import annotations

import duckdb
import pytest
from pyspark.sql import functions as F

from tessera.plans import quality_profiles as qp
from tessera.plans import retail_reports as rr
from tessera.plans.retail_reports_sql import SALES_LINES

from tests.conftest import duck

EXACT_CELLS = SALES_LINES + r"""
SELECT itc_company_id, CAST(month AS VARCHAR) AS month, product_category, COUNT(DISTINCT id) AS c,
  COUNT(DISTINCT transaction_ticket) AS t FROM sl GROUP BY ALL
"""

EXACT_PERIODS = SALES_LINES + r"""
, a AS (SELECT max(month) AS a FROM sl),
p AS (SELECT itc_company_id, id, transaction_ticket, amount, month, a.a FROM sl, a)
SELECT itc_company_id, 'month' AS period, COUNT(DISTINCT id) AS c, COUNT(DISTINCT transaction_ticket) AS t FROM p
  WHERE month = a GROUP BY ALL
UNION ALL SELECT itc_company_id, 'quarter', COUNT(DISTINCT id), COUNT(DISTINCT transaction_ticket) FROM p
  WHERE month BETWEEN date_trunc('quarter', a) AND a GROUP BY ALL
UNION ALL SELECT itc_company_id, 'trailing_12', COUNT(DISTINCT id), COUNT(DISTINCT transaction_ticket) FROM p
  WHERE month BETWEEN a - INTERVAL 11 MONTH AND a GROUP BY ALL
UNION ALL SELECT itc_company_id, 'ytd', COUNT(DISTINCT id), COUNT(DISTINCT transaction_ticket) FROM p
  WHERE month BETWEEN date_trunc('year', a) AND a GROUP BY ALL
"""


def _within(est: float, exact: int, tol: float) -> bool:
    return exact == 0 and est == 0 or abs(est - exact) <= tol * exact


@pytest.mark.parametrize("root_fixture", ["small_root", "odd_root"])
def test_sketch_cube_estimates_stay_within_bounds(spark, request, root_fixture):
    root = request.getfixturevalue(root_fixture)
    cube = rr.sales_sketch_cube(spark, root).collect()
    exact = {(r[0], r[1], r[2]): (r[3], r[4]) for r in duck(root).execute(EXACT_CELLS).fetchall()}
    assert len(cube) == len(exact)
    good = 0
    for r in cube:
        c, t = exact[(r["itc_company_id"], str(r["month"]), r["product_category"])]
        assert _within(r["customers_est"], c, 0.05) and _within(r["tickets_est"], t, 0.05)
        good += _within(r["customers_est"], c, 0.02) and _within(r["tickets_est"], t, 0.02)
    assert good >= 0.95 * len(cube)


def test_period_distinct_counts_come_from_merged_sketches(spark, small_root):
    got = {(r["itc_company_id"], r["period"]): (r["customers"], r["tickets"])
           for r in rr.distinct_customers_by_period(spark, small_root).collect()}
    want = {(r[0], r[1]): (r[2], r[3]) for r in duck(small_root).execute(EXACT_PERIODS).fetchall()}
    assert set(got) == set(want)
    for k, (c, t) in want.items():
        assert _within(got[k][0], c, 0.05) and _within(got[k][1], t, 0.05)


def test_quartiles_are_within_one_percent_of_rank(spark, small_root):
    out = qp.profile_numeric(spark, small_root).collect()
    con = duckdb.connect()
    path = f"{small_root}/retail_lines.parquet"
    for r in out:
        col = {"gross": ("CASE WHEN regexp_full_match(trim(product_item_gross_amount), '-?[0-9]+(\\.[0-9]*)?') "
                         "THEN TRY_CAST(trim(product_item_gross_amount) AS DECIMAL(18,2)) END")}.get(
            r["column_name"], r["column_name"])
        values = sorted(float(v[0]) for v in con.execute(
            f"SELECT {col} FROM '{path}' WHERE itc_company_id = ? AND {col} IS NOT NULL", [r["itc_company_id"]]
        ).fetchall())
        n = len(values)
        assert r["n"] == n and r["min"] == values[0] and r["max"] == values[-1]
        for q, name in ((0.25, "p25"), (0.5, "p50"), (0.75, "p75")):
            rank = q * n
            ranks = [i for i, v in enumerate(values, start=1) if v == r[name]]
            assert ranks and min(abs(i - rank) for i in ranks) <= max(1.0, 0.01 * n)


def test_sample_partitions_laws(spark, small_root):
    first = sorted((r["month"], r["sample_date"]) for r in rr.sample_partitions(spark, small_root).collect())
    again = sorted((r["month"], r["sample_date"]) for r in rr.sample_partitions(spark, small_root).collect())
    assert first == again
    days = spark.read.parquet(f"{small_root}/retail_lines.parquet").select("transaction_date").distinct()
    per_month = {r[0]: r[1] for r in days.groupBy(F.trunc("transaction_date", "month")).count().collect()}
    picked: dict = {}
    for month, day in first:
        assert day.replace(day=1) == month
        picked.setdefault(month, []).append(day)
    assert {m: len(v) for m, v in picked.items()} == {m: min(3, n) for m, n in per_month.items()}
    assert len({d for _, d in first}) == len(first)
    other = sorted(r["sample_date"] for r in rr.sample_partitions(spark, small_root, seed=11).collect())
    assert other != [d for _, d in first]
