"""Integrity gates, rule-based quality scores, row flags and result checks.

Rules are rows of a rules table (id, name, type, criticality, target table and
column, JSON parameters, threshold, active flag). They are configuration -- a
bounded handful -- so they are read to the driver and turned into column
expressions: every row-level rule of a table is counted in one scan, and each
uniqueness or reference rule adds one aggregation or join.
"""

from __future__ import annotations

import datetime as dt
import json
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.operators.clean import attach_totals

RESULT_COLUMNS = ["dq_control_id", "dq_config_id", "execution_date", "process_date", "total_records",
                  "valid_records", "invalid_records", "pct_compliance", "dq_status"]
GATE_SCHEMA = ("rule_code string, source_id string, check_type string, check_action string, integrity_status string, "
               "stop_flag int, rows_evaluated bigint, rows_affected bigint, stop_reason string")
WARN_MARGIN = 5.0
ACTIONS = {"critical": "block", "high": "alert", "medium": "daily_report", "low": "dashboard"}


@dataclass
class Rule:
    """One quality rule: ``kind`` is not_null, allowed_values, range, reference, unique_key or sql."""

    rule_id: str
    name: str
    kind: str
    column: str
    params: dict = field(default_factory=dict)
    threshold: float = 100.0
    criticality: str = "medium"


def load_rules(rules: DataFrame, target_table: str) -> list[Rule]:
    """Active rules of one target table (configuration rows, read to the driver)."""
    rows = (rules.filter((F.col("target_table") == target_table) & F.col("is_active"))
            .orderBy("dq_config_id").collect())
    return [Rule(r["dq_config_id"], r["rule_name"], r["rule_type"], r["target_column"],
                 json.loads(r["rule_params"] or "{}"), float(r["threshold_pct"]), r["criticality"])
            for r in rows]


def invalid_condition(rule: Rule, run_date: dt.date | None = None) -> Column | None:
    """Row-level condition that makes a row invalid; None for set-level rules."""
    c = F.col(rule.column)
    if rule.kind == "not_null":
        return c.isNull()
    if rule.kind == "allowed_values":
        return c.isNull() | ~c.isin(*rule.params["values"])
    if rule.kind == "sql":
        # Free SQL: a condition that is true for invalid rows; ``:run_date`` is the run date.
        text = rule.params["condition"]
        if ":run_date" in text:
            if run_date is None:
                raise ValueError(f"rule {rule.rule_id} needs a run date")
            text = text.replace(":run_date", f"DATE'{run_date.isoformat()}'")
        return F.coalesce(F.expr(text), F.lit(False))
    if rule.kind == "range":
        p = rule.params
        if "min_days_before_run" in p:
            if run_date is None:
                raise ValueError(f"rule {rule.rule_id} needs a run date")
            lo = run_date - dt.timedelta(days=int(p["min_days_before_run"]))
            hi = run_date - dt.timedelta(days=int(p["max_days_before_run"]))
            lo_c, hi_c = F.lit(lo).cast("date"), F.lit(hi).cast("date")
        else:
            lo_c, hi_c = F.lit(p["min"]), F.lit(p["max"])
        return c.isNull() | (c < lo_c) | (c > hi_c)
    return None


def _reference_flags(df: DataFrame, rules: Sequence[Rule], tables: dict[str, DataFrame]) -> DataFrame:
    """Add ``__ref_<i>`` = true where a non-NULL value is absent from the referenced column."""
    out = df
    for i, r in enumerate(rules):
        ref = (tables[r.params["table"]].select(F.col(r.params["column"]).alias(f"__refkey_{i}"))
               .filter(F.col(f"__refkey_{i}").isNotNull()).distinct().withColumn(f"__hit_{i}", F.lit(True)))
        out = out.join(ref, out[r.column] == ref[f"__refkey_{i}"], "left")
        out = out.withColumn(f"__ref_{i}", F.col(r.column).isNotNull() & F.col(f"__hit_{i}").isNull()).drop(
            f"__refkey_{i}", f"__hit_{i}")
    return out


def dq_score(df: DataFrame, rules: Sequence[Rule], process_date: dt.date, run_date: dt.date | None = None,
             tables: dict[str, DataFrame] | None = None) -> DataFrame:
    """One result row per rule: total, valid, invalid, compliance percentage and pass/warn/fail.

    compliance = 100 on an empty table, else round(100 * valid / total, 2). A
    uniqueness rule counts duplicated key *groups* against the total of rows.
    """
    spark = df.sparkSession
    run = run_date or process_date
    row_rules = [r for r in rules if invalid_condition(r, run) is not None]
    ref_rules = [r for r in rules if r.kind == "reference"]
    uniq_rules = [r for r in rules if r.kind == "unique_key"]
    scored = _reference_flags(df, ref_rules, tables or {}) if ref_rules else df
    aggs = [F.count(F.lit(1)).alias("__total")]
    aggs += [F.count_if(invalid_condition(r, run)).alias(r.rule_id) for r in row_rules]
    aggs += [F.count_if(F.col(f"__ref_{i}")).alias(r.rule_id) for i, r in enumerate(ref_rules)]
    counts = scored.agg(*aggs)
    ids = [r.rule_id for r in row_rules + ref_rules]
    parts = []
    if ids:
        parts.append(counts.unpivot(["__total"], ids, "dq_config_id", "invalid_records"))
    total = counts.select("__total")
    for r in uniq_rules:
        keys = r.params.get("keys") or [r.column]
        dup = df.groupBy(*keys).count().filter(F.col("count") > 1).agg(F.count(F.lit(1)).alias("invalid_records"))
        parts.append(attach_totals(dup, total).select("__total", F.lit(r.rule_id).alias("dq_config_id"),
                                                          "invalid_records"))
    if not parts:
        return spark.createDataFrame([], "dq_control_id string, dq_config_id string, execution_date date, "
                                         "process_date date, total_records bigint, valid_records bigint, "
                                         "invalid_records bigint, pct_compliance double, dq_status string")
    res = parts[0]
    for p in parts[1:]:
        res = res.unionByName(p)
    meta = spark.createDataFrame([(r.rule_id, r.threshold) for r in rules], "dq_config_id string, threshold double")
    res = res.join(F.broadcast(meta), "dq_config_id")
    tot, inv = F.col("__total"), F.col("invalid_records")
    pct = F.when(tot == 0, F.lit(100.0)).otherwise(F.round((tot - inv).cast("double") * 100.0 / tot, 2))
    res = res.withColumn("pct_compliance", pct)
    status = (F.when(F.col("pct_compliance") >= F.col("threshold"), "pass")
              .when(F.col("pct_compliance") >= F.col("threshold") - WARN_MARGIN, "warn").otherwise("fail"))
    stamp = F.date_format(F.current_timestamp(), "yyyyMMddHHmmssSSS")
    return res.select(
        F.concat_ws("-", F.col("dq_config_id"), F.lit(process_date.strftime("%Y%m%d")), stamp).alias("dq_control_id"),
        "dq_config_id", F.current_date().alias("execution_date"), F.lit(process_date).cast("date").alias("process_date"),
        F.col("__total").cast("bigint").alias("total_records"), (tot - inv).cast("bigint").alias("valid_records"),
        inv.cast("bigint").alias("invalid_records"), "pct_compliance", status.alias("dq_status"))


def failing_rows(df: DataFrame, rules: Sequence[Rule], run_date: dt.date | None = None,
                 tables: dict[str, DataFrame] | None = None) -> DataFrame:
    """Every row that a rule finds invalid, once per rule, with the rule's id as ``dq_config_id``.

    For a uniqueness rule every row of a repeated key combination is invalid.
    """
    ref_rules = [r for r in rules if r.kind == "reference"]
    scored = _reference_flags(df, ref_rules, tables or {}) if ref_rules else df
    failed = [F.when(cond, F.lit(r.rule_id)) for r in rules
              if (cond := invalid_condition(r, run_date)) is not None]
    failed += [F.when(F.col(f"__ref_{i}"), F.lit(r.rule_id)) for i, r in enumerate(ref_rules)]
    ids = F.array_compact(F.array(*failed)) if failed else F.array().cast("array<string>")
    out = scored.select(*df.columns, F.explode(ids).alias("dq_config_id"))
    for r in [r for r in rules if r.kind == "unique_key"]:
        keys = r.params.get("keys") or [r.column]
        repeated = df.groupBy(*keys).count().filter(F.col("count") > 1).select(*keys)
        rows = df.join(repeated, keys, "left_semi")
        out = out.unionByName(rows.withColumn("dq_config_id", F.lit(r.rule_id)))
    return out


def flag_rows(df: DataFrame, rules: Sequence[Rule], run_date: dt.date | None = None) -> DataFrame:
    """Add ``dq_flag_ind`` (0 valid, 1 failing), failed rule ids (ascending, ',') and names ('; ')."""
    out = df
    checks: list[tuple[Rule, Column]] = []
    for r in sorted(rules, key=lambda r: r.rule_id):
        cond = invalid_condition(r, run_date)
        if cond is None and r.kind == "unique_key":
            keys = r.params.get("keys") or [r.column]
            flag = f"__dup_{len(checks)}"
            dup = (df.groupBy(*keys).agg(F.count(F.lit(1)).alias("__n")).filter(F.col("__n") > 1)
                   .select(*[F.col(k).alias(f"__k_{k}") for k in keys]).withColumn(flag, F.lit(True)))
            cond_join = None
            for k in keys:
                e = out[k].eqNullSafe(dup[f"__k_{k}"])
                cond_join = e if cond_join is None else cond_join & e
            out = out.join(dup, cond_join, "left").drop(*[f"__k_{k}" for k in keys])
            cond = F.coalesce(F.col(flag), F.lit(False))
        if cond is not None:
            checks.append((r, cond))
    failed = F.filter(F.array(*[F.when(c, F.struct(F.lit(r.rule_id).alias("i"), F.lit(r.name).alias("n")))
                                for r, c in checks]), lambda x: x.isNotNull())
    out = out.withColumn("__failed", failed)
    any_fail = F.size("__failed") > 0
    base = [c for c in df.columns if c not in ("dq_flag_ind", "dq_control_msg", "dq_config_id")]
    return out.select(
        *base,
        F.when(any_fail, 1).otherwise(0).cast("bigint").alias("dq_flag_ind"),
        F.when(any_fail, F.array_join(F.transform("__failed", lambda x: x["n"]), "; ")).alias("dq_control_msg"),
        F.when(any_fail, F.array_join(F.transform("__failed", lambda x: x["i"]), ",")).alias("dq_config_id"))


def failure_summary(results: DataFrame, rules: DataFrame) -> DataFrame:
    """Results per criticality with the action due; ``run_failed`` when any critical rule failed."""
    j = results.join(rules.select("dq_config_id", "criticality"), "dq_config_id")
    per = j.groupBy("criticality").agg(
        F.count(F.lit(1)).alias("rules"),
        F.count_if(F.col("dq_status") == "fail").alias("fails"),
        F.count_if(F.col("dq_status") == "warn").alias("warns"))
    action = F.coalesce(F.try_element_at(F.create_map(*[F.lit(x) for kv in ACTIONS.items() for x in kv]),
                                         F.col("criticality")), F.lit("none"))
    per = per.withColumn("action_due", F.when(F.col("fails") > 0, action).otherwise(F.lit("none")))
    crit = per.agg(F.max(F.when((F.col("criticality") == "critical") & (F.col("fails") > 0), 1).otherwise(0))
                   .alias("__crit"))
    return (attach_totals(per, crit)
            .withColumn("run_failed", F.col("__crit") == 1).drop("__crit"))


@dataclass
class GateResult:
    """Gate rows plus the overall stop flag and joined reasons."""

    rows: DataFrame
    stop: bool
    reasons: str


def key_counts(df: DataFrame, keys: Sequence[str]) -> dict:
    """Rows, rows with a NULL key and distinct complete keys of a source, in one aggregate."""
    any_null = F.lit(False)
    for k in keys:
        any_null = any_null | F.col(k).isNull()
    row = df.agg(F.count(F.lit(1)).alias("rows"), F.count_if(any_null).alias("nulls"),
                 F.count_distinct(*[F.col(k) for k in keys]).alias("keys")).first()
    return row.asDict()


def integrity_gate(landing: DataFrame, identity: DataFrame | dict,
                   landing_key: Sequence[str] = ("party_id", "consent_transaction_id"),
                   identity_key: Sequence[str] = ("party_id", "itc_company_id"),
                   landing_name: str = "consent_landing", identity_name: str = "party_identity") -> GateResult:
    """Freshness (an empty day stops the run), then duplicate and NULL-key checks that exclude rows.

    ``identity`` may be given as its ``key_counts`` when a run gates several days
    against the same identity table.
    """
    spark = landing.sparkSession
    lc = key_counts(landing, landing_key)
    ic = identity if isinstance(identity, dict) else key_counts(identity, identity_key)
    empty = lc["rows"] == 0
    reason = f"no rows in {landing_name} for the day" if empty else ""
    data = [
        ("RI-001", landing_name, "freshness", "stop", "FAILED" if empty else "PASSED", 1 if empty else 0,
         lc["rows"], 0, reason),
    ]
    for code_dup, code_null, name, c in (("RI-002", "RI-003", landing_name, lc), ("RI-004", "RI-005", identity_name, ic)):
        dups = (c["rows"] - c["nulls"]) - c["keys"]
        data.append((code_dup, name, "duplicates", "exclude", "PASSED" if dups == 0 else "FAILED", 0,
                     c["rows"], dups, ""))
        data.append((code_null, name, "null_key", "exclude", "PASSED" if c["nulls"] == 0 else "FAILED", 0,
                     c["rows"], c["nulls"], ""))
    return GateResult(spark.createDataFrame(data, GATE_SCHEMA), empty, reason)


@dataclass
class SourceCheck:
    """A check of one source before a run; a failed one stops the run when ``action`` is ``stop``.

    ``kind`` is ``freshness`` (rows dated within ``tolerance_days`` of the process date, by
    the one column given), ``duplicates`` or ``null_key`` (of the key columns).
    """

    code: str
    source: str
    kind: str
    columns: Sequence[str]
    action: str = "exclude"
    tolerance_days: int = 0


def source_readiness(tables: Mapping[str, DataFrame], checks: Sequence[SourceCheck],
                     process_date: dt.date) -> GateResult:
    """One row per check, the overall stop flag and the reasons joined by ``' | '``."""
    data, counted = [], {}
    for check in checks:
        source = tables[check.source]
        if check.kind == "freshness":
            since = process_date - dt.timedelta(days=check.tolerance_days)
            rows, affected = source.filter(F.col(check.columns[0]) >= F.lit(since)).count(), 0
            failed, reason = rows == 0, f"no rows in {check.source} since {since}"
        else:
            key = (check.source, *check.columns)
            counts = counted[key] = counted.get(key) or key_counts(source, check.columns)
            rows = counts["rows"]
            affected = counts["nulls"] if check.kind == "null_key" else rows - counts["nulls"] - counts["keys"]
            failed, reason = affected > 0, f"{affected} rows of {check.source} fail the check for {check.kind}"
        stop = failed and check.action == "stop"
        data.append((check.code, check.source, check.kind, check.action, "FAILED" if failed else "PASSED", int(stop),
                     rows, affected, reason if stop else ""))
    results = next(iter(tables.values())).sparkSession.createDataFrame(data, GATE_SCHEMA)
    reasons = [row[-1] for row in data if row[-1]]
    return GateResult(results, bool(reasons), " | ".join(reasons))


class RunFailed(RuntimeError):
    """A step of a run stopped or failed; its status or check rows are attached."""

    def __init__(self, status: DataFrame, reason: str = "the run did not succeed"):
        super().__init__(reason)
        self.status = status


def append_results(results: DataFrame, path: str) -> DataFrame:
    """Append one run's result rows to the results table and return just those rows.

    There is one row per rule, so the rows are computed once and kept in memory.
    """
    kept = results.sparkSession.createDataFrame(results.collect(), results.schema)
    kept.write.mode("append").parquet(path)
    return kept


def raise_if_failed(summary: DataFrame) -> DataFrame:
    """End the run in error when the failure summary says a critical rule failed."""
    if summary.filter(F.col("run_failed")).limit(1).count() > 0:
        raise RuntimeError("a critical quality rule failed; the run is blocked")
    return summary


def require_rows(df: DataFrame, what: str = "input") -> DataFrame:
    """Fail before any write when ``df`` is empty."""
    if df.isEmpty():
        raise ValueError(f"{what} is empty; nothing is written")
    return df


def key_coverage(df: DataFrame, other: DataFrame, key: str, by: Sequence[str] = ()) -> DataFrame:
    """Distinct non-NULL keys, how many have a match in ``other`` and the percentage."""
    ids = df.filter(F.col(key).isNotNull()).select(*by, key).distinct()
    hits = other.select(key).filter(F.col(key).isNotNull()).distinct().withColumn("__hit", F.lit(1))
    j = ids.join(hits, key, "left")
    out = j.groupBy(*by).agg(F.count(F.lit(1)).alias("ids"), F.count("__hit").alias("matched"))
    return out.withColumn("coverage_pct", F.round(F.try_divide(F.col("matched").cast("double") * 100,
                                                               F.when(F.col("ids") > 0, F.col("ids")).cast("double")), 2))
