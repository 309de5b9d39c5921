"""Generic building blocks on small hand-built frames."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F
from pyspark.sql.types import DateType, DecimalType, LongType, StringType, StructField, StructType

from tessera.functions.scalars import band, clean_label, flag_any, flag_count, map_values, safe_pct
from tessera.operators import quality
from tessera.operators.clean import conform, fill_defaults, select_audience, with_audit
from tessera.operators.validation import validate_result
from tessera.sources.sinks import add_columns, export_text, scan_range, update_columns, upsert


def test_recode_band_flags_and_percentages(spark):
    df = spark.createDataFrame([("a", 17, 1, None, 5.0, 0.0), ("b", 18, 0, 0, 1.0, 3.0), (None, 81, None, 1, 0.0, 8.0)],
                               "code string, age int, f1 int, f2 int, part double, whole double")
    rows = df.select(
        map_values("code", {"a": "ALPHA", "b": "BETA"}, "OTHER").alias("m"),
        band("age", [(18, 25, "18-25"), (26, 80, "26-80")]).alias("b"),
        flag_any(["f1", "f2"]).alias("any"), flag_count(["f1", "f2"]).alias("n"),
        safe_pct("part", "whole").alias("pct")).collect()
    assert [r["m"] for r in rows] == ["ALPHA", "BETA", "OTHER"]
    assert [r["b"] for r in rows] == ["NO DEFINIDO", "18-25", "NO DEFINIDO"]
    assert [(r["any"], r["n"]) for r in rows] == [(1, 1), (0, 0), (1, 1)]
    assert [r["pct"] for r in rows] == [None, 33.33, 0.0]


def test_clean_label_blanks(spark):
    df = spark.createDataFrame([(" lima ",), ("-",), ("",), (None,)], "d string")
    assert [r[0] for r in df.select(clean_label("d")).collect()] == ["LIMA", "NO DEFINIDO", "NO DEFINIDO", "NO DEFINIDO"]


def test_conform_casts_safely_and_adds_missing_columns(spark):
    raw = spark.createDataFrame([("2026-03-05", "12", "x"), ("2026", "N/A", "y")], "d string, n string, keep string")
    schema = StructType([StructField("d", DateType()), StructField("amount", LongType()),
                         StructField("keep", StringType()), StructField("absent", DecimalType(18, 2))])
    out = conform(raw, schema, {"amount": "n"}).collect()
    assert out[0]["d"] == dt.date(2026, 3, 5) and out[0]["amount"] == 12 and out[0]["absent"] is None
    assert out[1]["d"] is None and out[1]["amount"] is None


def test_audit_stamps_and_defaults(spark):
    df = spark.createDataFrame([(1, None)], "a int, b int")
    out = fill_defaults(with_audit(df, "FEED", user="loader"), {"b": 0}).first()
    assert out["record_source"] == "FEED" and out["creation_user"] == "loader" and out["load_date"] is not None
    assert out["b"] == 0


def test_pure_upsert_update_and_audience(spark):
    target = spark.createDataFrame([("k1", "a"), ("k2", "b"), ("k2", "b2")], "k string, v string")
    source = spark.createDataFrame([("k2", "B"), ("k3", "C")], "k string, v string")
    assert sorted(tuple(r) for r in upsert(target, source, ["k"]).collect()) == [("k1", "a"), ("k2", "B"), ("k3", "C")]
    updated = update_columns(target, source, ["k"], ["v"], flag="changed").collect()
    assert sorted(tuple(r) for r in updated) == [("k1", "a", False), ("k2", "B", True), ("k2", "B", True)]
    people = spark.createDataFrame([("k1", 5), ("k2", 9), ("k3", 9)], "k string, score int")
    allowed = spark.createDataFrame([("k2",), ("k3",), (None,)], "k string")
    emails = spark.createDataFrame([("k3",)], "k string")
    assert [r["k"] for r in select_audience(people, F.col("score") > 6, allowed, emails, key="k").collect()] == ["k3"]


def test_scan_add_columns_and_text_export(spark):
    df = spark.createDataFrame([(dt.date(2026, 1, 1), 1.5), (dt.date(2026, 4, 1), 2.0)], "d date, x double")
    assert scan_range(df, "d", dt.date(2026, 1, 1), dt.date(2026, 3, 31)).count() == 1
    wider = add_columns(df, StructType([StructField("x", StringType()), StructField("y", LongType())]))
    assert wider.columns == ["d", "x", "y"] and dict(wider.dtypes)["x"] == "double"
    assert export_text(df).first()["d"] == "2026-01-01"


def test_failure_summary_actions(spark):
    rules = spark.createDataFrame([("R1", "critical"), ("R2", "high"), ("R3", "low")],
                                  "dq_config_id string, criticality string")
    results = spark.createDataFrame([("R1", "pass"), ("R2", "fail"), ("R3", "warn")], "dq_config_id string, dq_status string")
    out = {r["criticality"]: (r["fails"], r["warns"], r["action_due"], r["run_failed"])
           for r in quality.failure_summary(results, rules).collect()}
    assert out == {"critical": (0, 0, "none", False), "high": (1, 0, "alert", False), "low": (0, 1, "none", False)}
    quality.raise_if_failed(quality.failure_summary(results, rules))
    blocked = spark.createDataFrame([("R1", "fail")], "dq_config_id string, dq_status string")
    summary = quality.failure_summary(blocked, rules)
    assert summary.first()["action_due"] == "block"
    try:
        quality.raise_if_failed(summary)
        raise AssertionError("a critical failure must end the run in error")
    except RuntimeError:
        pass


def test_validation_verdicts(spark):
    rows = [("A", dt.date(2026, m, 1), 100.0, 60.0, 40.0) for m in range(1, 7)]
    rows += [("B", dt.date(2026, m, 1), 100.0, 50.0, 50.0) for m in range(1, 6)]
    df = spark.createDataFrame(rows, "c string, month date, amount double, online_amount double, store_amount double")
    asked = ("month", ["c"], "amount", ["c", "month"], dt.date(2026, 7, 2),
             [dt.date(2026, m, 1) for m in range(1, 7)], [("A",), ("B",)])
    out = {r["check"]: r["status"] for r in validate_result(df, *asked).collect()}
    assert out["not_empty"] == "PASS" and out["dimensions_present"] == "WARN"
    assert out["subtotals"] == "PASS" and out["freshness"] == "PASS" and out["overall"] == "WARN"
    empty = validate_result(df.limit(0), *asked)
    assert {r["check"]: r["status"] for r in empty.collect()}["overall"] == "FAIL"


def test_key_coverage(spark):
    df = spark.createDataFrame([("031", "a"), ("031", "b"), ("031", None), ("047", "a")], "c string, id string")
    other = spark.createDataFrame([("a",), (None,)], "id string")
    out = {r["c"]: (r["ids"], r["matched"], r["coverage_pct"]) for r in quality.key_coverage(df, other, "id", ["c"]).collect()}
    assert out == {"031": (2, 1, 50.0), "047": (1, 1, 100.0)}


def test_conditional_rates(spark):
    from tessera.operators.aggregates import conditional_rates

    df = spark.createDataFrame([("g", "c1", True, 2.0), ("g", "c1", False, 1.0), ("g", "c2", False, 3.0),
                                ("h", "c3", None, 0.0)], "g string, cust string, online boolean, w double")
    out = {r["g"]: (r["base"], r["online"], r["online_pct"]) for r in
           conditional_rates(df, ["g"], {"online": F.col("online")}, distinct="cust").collect()}
    assert out == {"g": (2, 1, 50.0), "h": (1, 0, 0.0)}
    weighted = {r["g"]: r["online_pct"] for r in
                conditional_rates(df, ["g"], {"online": F.col("online")}, weight="w").collect()}
    assert weighted["g"] == 33.33 and weighted["h"] is None


def test_free_sql_rule_with_run_date(spark):
    df = spark.createDataFrame([(dt.date(2026, 6, 1),), (dt.date(2026, 7, 5),), (None,)], "d date")
    rule = quality.Rule("R9", "not in the future", "sql", "d", {"condition": "d > :run_date"}, 90.0)
    res = quality.dq_score(df, [rule], dt.date(2026, 6, 30)).first()
    assert res["invalid_records"] == 1 and res["pct_compliance"] == 66.67 and res["dq_status"] == "fail"
