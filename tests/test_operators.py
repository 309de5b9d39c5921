"""Operators on small hand-built inputs, including odd rows (NULLs, ties, repeats)."""

from __future__ import annotations

import datetime as dt
import gzip
import hashlib
import os
import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tessera.functions.scalars import merchant_key, person_hash, plain_decimal, strict_date
from tessera.operators import aggregates as agg
from tessera.operators import features as feat
from tessera.operators import graph, masters, quality, windows
from tessera.operators.clean import dedup_latest, facet_filter
from tessera.operators.matching import match_labels
from tessera.operators.privacy import decrypt_columns, encrypt_columns
from tessera.session import run_folder
from tessera.sources.landing import read_landing


def test_person_hash_pads_type_and_number(spark):
    """The document number is made up for the test."""
    df = spark.createDataFrame([("1", " 00012345 "), ("1", "1234567890123456"), (None, "1"), ("6", "")],
                               "t string, n string")
    out = [r[0] for r in df.select(person_hash("t", "n")).collect()]
    assert out[0] == hashlib.sha256(b"01000000000012345").hexdigest().upper()
    assert out[1:] == [None, None, None]


def test_strict_dates_and_plain_decimals(spark):
    df = spark.createDataFrame([("2026-03-05", " 12.5 "), ("2026", "N/A"), ("05/03/2026", ""),
                                ("2026-02-30", "1,50"), (None, None), ("2026-3-05", "-3.")], "d string, a string")
    rows = df.select(strict_date("d").alias("d"), plain_decimal("a").alias("a"),
                     plain_decimal("a", max_fraction_digits=2).alias("b")).collect()
    assert [r["d"] for r in rows] == [dt.date(2026, 3, 5), None, None, None, None, None]
    assert [None if r["a"] is None else float(r["a"]) for r in rows] == [12.5, None, None, None, None, -3.0]


def test_merchant_key(spark):
    df = spark.createDataFrame([("  farm. sol *123 ",), ("Hogar-Plus",), ("PEÑA  norte 4",)], "m string")
    assert [r[0] for r in df.select(merchant_key("m")).collect()] == ["FARM SOL", "HOGARPLUS", "PEÑA NORTE"]


def test_dedup_latest_breaks_ties_and_keeps_null_lowest(spark):
    df = spark.createDataFrame([("k", "2026-01-01", "b"), ("k", None, "z"), ("k", "2026-01-01", "a"),
                                ("j", None, "x")], "k string, t string, v string")
    out = {r["k"]: (r["t"], r["v"]) for r in dedup_latest(df, ["k"], ["t"]).collect()}
    assert out == {"k": ("2026-01-01", "b"), "j": (None, "x")}


def test_facet_filter_switches_off(spark):
    df = spark.createDataFrame([("031", "ONLINE"), ("047", "PRESENCIAL"), ("062", "ONLINE")], "c string, ch string")
    assert facet_filter(df, {"c": ["031", "047"], "ch": "ALL"}).count() == 2
    assert facet_filter(df, {"c": [], "ch": None}).count() == 3
    assert facet_filter(df, {"ch": "ONLINE"}).count() == 2


def test_neighbours_equals_plain_lag_and_lead(spark):
    rnd = random.Random(3)
    rows = [(f"c{rnd.randint(0, 3)}", f"t{i:04d}", dt.date(2026, 1, 1) + dt.timedelta(days=rnd.randint(0, 40)))
            for i in range(400)]
    rows += [("hot", f"h{i:04d}", dt.date(2026, 1, 1) + dt.timedelta(days=i % 7)) for i in range(300)]
    df = spark.createDataFrame(rows, "id string, ticket string, d date")
    got = windows.neighbours(df, ["id"], "d", "ticket", "d", "p", "n")
    w = Window.partitionBy("id").orderBy("d", "ticket")
    want = df.select("*", F.lag("d").over(w).alias("p"), F.lead("d").over(w).alias("n"))
    assert sorted(got.collect()) == sorted(want.collect())


def test_value_tiers_on_hand_built_amounts(spark):
    amounts = spark.createDataFrame([(f"c{i}", float(a)) for i, a in enumerate([100, 200, 300, 20000, 0, -5])],
                                    "id string, amount double")
    out = {r["id"]: (r["tier"], r["t1"], r["t2"]) for r in feat.value_tiers(amounts, 10000.0).collect()}
    assert set(out) == {"c0", "c1", "c2", "c3"}
    assert out["c0"][1] == pytest.approx(200.0) and out["c0"][2] == pytest.approx(300.0)
    assert out["c2"][0] == "CLIENTE VIP" and out["c3"][0] == "CLIENTE VIP"
    assert out["c1"][0] == "CLIENTE TOP" and out["c0"][0] == "CLIENTE REGULAR"


def test_rollup_keeps_real_null_apart_from_total(spark):
    df = spark.createDataFrame([("031", None, 5.0, "t1", "a"), ("031", "X", 3.0, "t2", "a")],
                               "c string, cat string, amount double, t string, id string")
    out = agg.rollup_report(df, ["c", "cat"], distinct={"tickets": "t", "customers": "id"})
    rows = {(r["c"], r["cat"], r["level"]): float(r["amount"]) for r in out.collect()}
    assert rows == {("031", None, 2): 5.0, ("031", "X", 2): 3.0, ("031", "TOTAL", 1): 8.0, ("TOTAL", "TOTAL", 0): 8.0}


def test_sketches_estimate_distinct_counts_and_merge(spark):
    rows = [(f"g{i % 5}", f"u{i % 3000}") for i in range(20000)]
    df = spark.createDataFrame(rows, "g string, u string").withColumn("amount", F.lit(1.0))
    cube = agg.build_sketch_cube(df, ["g"], {"s": "u"})
    exact = {r["g"]: r["n"] for r in df.groupBy("g").agg(F.count_distinct("u").alias("n")).collect()}
    for r in cube.select("g", agg.estimate("s").alias("e")).collect():
        assert abs(r["e"] - exact[r["g"]]) / exact[r["g"]] < 0.02
    merged = agg.merge_sketches(cube, [], {"all": F.lit(True)}, ["s"]).select(agg.estimate("s")).first()[0]
    assert abs(merged - 3000) / 3000 < 0.02


def test_match_labels_exact_approximate_and_none(spark):
    keys = spark.createDataFrame([("FARMACIA SOL",), ("FARMACIA SOLL",), ("TIENDA NOVA",), ("XYZ",)], "key string")
    out = {r["key"]: (r["label"], r["method"], r["distance"]) for r in
           match_labels(keys, "key", ["FARMACIA SOL", "TIENDAS NOVA"], 2).collect()}
    assert out == {"FARMACIA SOL": ("FARMACIA SOL", "exact", 0), "FARMACIA SOLL": ("FARMACIA SOL", "approximate", 1),
                   "TIENDA NOVA": ("TIENDAS NOVA", "approximate", 1), "XYZ": (None, "none", None)}


def test_reach_handles_cycles_and_depth(spark):
    edges = spark.createDataFrame([("a", "b"), ("b", "c"), ("c", "a"), ("c", "d"), ("d", "d"), ("a", "b")],
                                  "source_asset string, target_asset string")
    down = {r["asset"]: r["depth"] for r in graph.reach(edges, "a", "downstream").collect()}
    assert down == {"b": 1, "c": 2, "d": 3}
    assert {r["asset"] for r in graph.reach(edges, "a", "downstream", 2).collect()} == {"b", "c"}
    assert {r["asset"]: r["depth"] for r in graph.reach(edges, "d", "upstream").collect()} == {"c": 1, "b": 2, "a": 3}


def test_versions_keep_a_change_back_and_reapply_adds_nothing(spark):
    tracked = ["a", "b"]
    feed = spark.createDataFrame([
        ("p1", dt.date(2026, 1, 31), "ab", "c"), ("p1", dt.date(2026, 2, 28), "a", "bc"),
        ("p1", dt.date(2026, 3, 31), "ab", "c"), ("p2", dt.date(2026, 1, 31), None, "x"),
        ("p2", dt.date(2026, 3, 31), None, "x"), ("p2", dt.date(2026, 3, 31), None, "x")],
        "k string, snapshot_date date, a string, b string")
    versions = masters.build_versions(feed, "k", tracked)
    assert versions.filter(F.col("k") == "p1").count() == 3
    assert versions.filter(F.col("k") == "p2").count() == 1
    path = run_folder(spark, "test_versions")
    for day in ("2026-01-31", "2026-02-28", "2026-03-31", "2026-03-31", "2026-02-28"):
        snap = feed.filter(F.col("snapshot_date") == F.lit(day).cast("date"))
        masters.append_versions(spark, snap, path, "k", tracked, day)
    stored = spark.read.parquet(path)
    assert sorted((r["k"], str(r["valid_from"])) for r in stored.collect()) == sorted(
        (r["k"], str(r["valid_from"])) for r in versions.collect())


def test_upsert_twice_changes_nothing(spark):
    path = run_folder(spark, "test_upsert")
    first = spark.createDataFrame([("p1", 1), ("p2", 2)], "k string, v int")
    second = spark.createDataFrame([("p2", 20), ("p3", 3)], "k string, v int")
    masters.upsert_table(spark, first, path, "k", buckets=4)
    masters.upsert_table(spark, second, path, "k", buckets=4)
    masters.upsert_table(spark, second, path, "k", buckets=4)
    out = sorted((r["k"], r["v"]) for r in spark.read.parquet(path).collect())
    assert out == [("p1", 1), ("p2", 20), ("p3", 3)]


def test_encryption_round_trip_and_bound_to_owner(spark):
    keys = {"EMAIL": os.urandom(32), "PHONE": os.urandom(32)}
    df = spark.createDataFrame([("id1", "EMAIL", "a@b.example"), ("id2", "PHONE", "999")],
                               "id string, t string, v string")
    enc = encrypt_columns(df, "v", "t", keys, "id", "c")
    back = decrypt_columns(enc, "c", "t", keys, "id", "p")
    assert [r["p"] for r in back.orderBy("id").collect()] == ["a@b.example", "999"]
    plan = enc._jdf.queryExecution().toString()
    assert not any(text in plan.lower() for key in keys.values() for text in (key.hex(), str(list(key))[1:-1]))
    moved = enc.withColumn("id", F.lit("someone-else"))
    assert decrypt_columns(moved, "c", "t", keys, "id", "p").filter(F.col("p").isNotNull()).count() == 0


def _rules():
    return [quality.Rule("R1", "id present", "not_null", "id", {}, 100.0, "critical"),
            quality.Rule("R2", "type allowed", "allowed_values", "t", {"values": ["a", "b"]}, 90.0, "high"),
            quality.Rule("R3", "unique key", "unique_key", "id", {"keys": ["id"]}, 100.0, "medium")]


def test_dq_score_thresholds_and_uniqueness_groups(spark):
    rows = [("x", "a"), ("x", "b"), ("y", "c"), (None, "a")] + [(f"u{i}", "a") for i in range(16)]
    df = spark.createDataFrame(rows, "id string, t string")
    res = {r["dq_config_id"]: r for r in quality.dq_score(df, _rules(), dt.date(2026, 6, 30)).collect()}
    assert res["R1"]["invalid_records"] == 1 and res["R1"]["pct_compliance"] == 95.0
    assert res["R1"]["dq_status"] == "warn"
    assert res["R2"]["invalid_records"] == 1 and res["R2"]["dq_status"] == "pass"
    assert res["R3"]["invalid_records"] == 1 and res["R3"]["total_records"] == 20
    empty = spark.createDataFrame([], "id string, t string")
    assert {r["pct_compliance"] for r in quality.dq_score(empty, _rules(), dt.date(2026, 6, 30)).collect()} == {100.0}


def test_flag_rows_lists_failed_rules_in_order(spark):
    df = spark.createDataFrame([("x", "a"), ("x", "z"), (None, "z"), ("y", "b")], "id string, t string")
    out = {(r["id"], r["t"]): (r["dq_flag_ind"], r["dq_config_id"], r["dq_control_msg"])
           for r in quality.flag_rows(df, _rules()).collect()}
    assert out[("y", "b")] == (0, None, None)
    assert out[("x", "z")] == (1, "R2,R3", "type allowed; unique key")
    assert out[(None, "z")] == (1, "R1,R2", "id present; type allowed")


def test_integrity_gate_counts(spark):
    landing = spark.createDataFrame([("p1", "t1"), ("p1", "t1"), ("p2", None), (None, None)], "party_id string, "
                                    "consent_transaction_id string")
    identity = spark.createDataFrame([("p1", "015")], "party_id string, itc_company_id string")
    gate = quality.integrity_gate(landing, identity)
    rows = {r["rule_code"]: (r["integrity_status"], r["rows_affected"]) for r in gate.rows.collect()}
    assert not gate.stop
    assert rows["RI-002"] == ("FAILED", 1) and rows["RI-003"] == ("FAILED", 2) and rows["RI-004"] == ("PASSED", 0)
    empty = quality.integrity_gate(landing.limit(0), identity)
    assert empty.stop and empty.reasons


def test_read_landing_keeps_quoted_lines_and_fails_on_missing_folder(spark, tmp_path):
    folder = tmp_path / "20260315" / "0001"
    folder.mkdir(parents=True)
    # Made-up consent rows for the test; the signed document holds the delimiter and a line break.
    values = ["2026-03-16", "015", "BANCO", "01", "BANCA", "T1", "P1", "CP_2", "DL", "01", "WEB", "", "", "otorgado",
              "2026-03-14", "2026-03-14 10:00:00", '"line one|still\nline two"', "LPDP", "2026-03-16 01:00:00", "svc"]
    with gzip.open(folder / "CONSENT_20260315.txt.gz", "wt") as fh:
        fh.write("|".join(values) + "\n")
    df = read_landing(spark, str(tmp_path), dt.date(2026, 3, 15))
    row = df.first()
    assert row["signed_document"] == "line one|still\nline two" and row["employee_id"] is None
    assert row["file_name"].endswith("20260315/0001/CONSENT_20260315.txt.gz")
    with pytest.raises(FileNotFoundError):
        read_landing(spark, str(tmp_path), dt.date(2026, 3, 16))
