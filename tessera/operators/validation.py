"""Validation of a finished result table: nine checks and a worst-of verdict.

Statistics are computed by Spark in a few aggregates over the result; only the
handful of numbers behind each verdict come back to the driver.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ORDER = {"PASS": 0, "WARN": 1, "FAIL": 2}


def validate_result(df: DataFrame, period: str, dims: Sequence[str], measure: str, keys: Sequence[str],
                    as_of: dt.date, periods: Sequence[dt.date], groups: Sequence[tuple],
                    parts: Sequence[str] = ("online_amount", "store_amount")) -> DataFrame:
    """Emptiness, period coverage, dimension coverage, NULL keys, outliers, subtotals,
    change on the prior period, freshness and row count, then an overall verdict.

    ``periods`` and ``groups`` (values of ``dims``) are what was requested of the result, so
    a month or a group that is absent from all of it is noticed too.

    Thresholds: NULL keys WARN up to 5%, FAIL above; outliers WARN above 10 x mean;
    subtotals WARN 0.1%-1% off, FAIL above 1%; change WARN for -90%..-50% or
    +300%..+1000%, FAIL outside -90%..+1000%; freshness WARN 7-30 days, FAIL above
    30; row count WARN above 3x or below half of a full grid of groups by periods.
    """
    spark = df.sparkSession
    any_null = F.lit(False)
    for k in keys:
        any_null = any_null | F.col(k).isNull()
    part_sum = sum((F.coalesce(F.col(p), F.lit(0)) for p in parts), F.lit(0))
    s = df.agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(any_null).alias("null_keys"),
        F.max(period).alias("last"), F.collect_set(period).alias("periods"),
        F.avg(F.col(measure).cast("double")).alias("mean"), F.max(F.col(measure).cast("double")).alias("max"),
        F.sum(F.col(measure).cast("double")).alias("total"), F.sum(part_sum.cast("double")).alias("parts"),
    ).first()
    checks: list[tuple[str, str, float | None, str]] = []
    rows = s["rows"]
    checks.append(("not_empty", "FAIL" if rows == 0 else "PASS", float(rows), "rows in the result"))
    if rows == 0:
        for name in ("periods_present", "dimensions_present", "null_keys", "outliers", "subtotals",
                     "change_prior_period", "freshness", "row_count"):
            checks.append((name, "FAIL", None, "empty result"))
    else:
        missing = len(set(periods) - set(s["periods"])) / len(periods)
        checks.append(("periods_present", "FAIL" if missing > 0.5 else "WARN" if missing > 0 else "PASS",
                       missing * 100, "percent of the requested periods missing"))
        newest = {tuple(r) for r in df.filter(F.col(period) == F.lit(s["last"])).select(*dims).distinct().collect()}
        absent = sorted(set(groups) - newest)
        checks.append(("dimensions_present", "WARN" if absent else "PASS", float(len(absent)),
                       "requested groups absent from the newest period"))
        null_pct = s["null_keys"] * 100.0 / rows
        checks.append(("null_keys", "FAIL" if null_pct > 5 else "WARN" if null_pct > 0 else "PASS",
                       null_pct, "percent of rows with a NULL key"))
        ratio = (s["max"] / s["mean"]) if s["mean"] else 0.0
        checks.append(("outliers", "WARN" if ratio > 10 else "PASS", ratio, "largest value over the mean"))
        off = abs(s["total"] - s["parts"]) * 100.0 / abs(s["total"]) if s["total"] else 0.0
        checks.append(("subtotals", "FAIL" if off > 1 else "WARN" if off >= 0.1 else "PASS", off,
                       "percent gap between the parts and the total"))
        per = {r[0]: r[1] for r in df.filter(F.col(period) >= F.add_months(F.lit(s["last"]), -1))
               .groupBy(period).agg(F.sum(F.col(measure).cast("double"))).collect()}
        prev = s["last"].replace(day=1)
        prev = (prev - dt.timedelta(days=1)).replace(day=1)
        cur_v, prev_v = per.get(s["last"]), per.get(prev)
        if cur_v is None or not prev_v:
            checks.append(("change_prior_period", "WARN", None, "no prior period to compare"))
        else:
            ch = (cur_v - prev_v) * 100.0 / prev_v
            status = ("FAIL" if ch < -90 or ch > 1000 else
                      "WARN" if (-90 <= ch <= -50) or (300 <= ch <= 1000) else "PASS")
            checks.append(("change_prior_period", status, ch, "percent change of the newest period"))
        nxt = (s["last"].replace(day=28) + dt.timedelta(days=4)).replace(day=1)
        age = (as_of - (nxt - dt.timedelta(days=1))).days
        checks.append(("freshness", "FAIL" if age > 30 else "WARN" if age >= 7 else "PASS", float(age),
                       "days from the end of the newest period"))
        expected = len(groups) * len(periods)
        rc = rows / expected if expected else 0.0
        checks.append(("row_count", "WARN" if rc > 3 or rc < 0.5 else "PASS", float(rows),
                       f"rows against {expected} expected"))
    worst = max(checks, key=lambda c: ORDER[c[1]])[1]
    checks.append(("overall", worst, None, "worst of all checks"))
    return spark.createDataFrame(checks, "check string, status string, observed double, detail string")
