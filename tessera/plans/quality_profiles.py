"""Quality scores, rule violations, result validation and profiling of raw retail lines."""

from __future__ import annotations

import datetime as dt
import functools
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.scalars import plain_decimal
from tessera.operators import quality as dq
from tessera.operators.clean import attach_totals
from tessera.operators.features import add_months
from tessera.operators.validation import validate_result
from tessera.plans.retail_reports import RETAIL_COMPANIES, monthly_company_sales
from tessera.session import run_folder
from tessera.sources.sinks import settle
from tessera.sources.tables import read_table

RUN_DATE = dt.date(2026, 6, 30)
CATEGORICAL = ["channel", "transaction_type", "product_category", "itc_company_id"]


def _rules(spark: SparkSession, root: str) -> list[dq.Rule]:
    return dq.load_rules(read_table(spark, root, "dq_rules"), "retail_lines")


def _reference_tables(spark: SparkSession, root: str, rules: list[dq.Rule]) -> dict[str, DataFrame]:
    names = {r.params["table"] for r in rules if r.kind == "reference"}
    return {n: read_table(spark, root, n) for n in names}


def retail_quality_scores(spark: SparkSession, root: str, process_date: dt.date = RUN_DATE,
                          results_path: str | None = None) -> DataFrame:
    """Quality scores of the raw retail lines; result rows are appended to the results table."""
    rules = _rules(spark, root)
    lines = read_table(spark, root, "retail_lines")
    res = dq.dq_score(lines, rules, process_date, tables=_reference_tables(spark, root, rules))
    target = results_path or run_folder(spark, "dq_results")
    return dq.append_results(res, target)


# Checks before the retail jobs run.
SOURCE_CHECKS = [
    dq.SourceCheck("SR-001", "retail_lines", "freshness", ["process_date"], "stop", 1),
    dq.SourceCheck("SR-002", "product_feed", "freshness", ["snapshot_date"], "stop", 31),
    dq.SourceCheck("SR-003", "party_identity", "duplicates", ["process_date", "itc_company_id", "party_id"], "stop"),
    dq.SourceCheck("SR-004", "party_identity", "null_key", ["process_date", "itc_company_id", "party_id"]),
    dq.SourceCheck("SR-005", "retail_lines", "null_key", ["id"]),
]


def source_readiness_gate(spark: SparkSession, root: str, process_date: dt.date = RUN_DATE,
                          checks: list[dq.SourceCheck] = SOURCE_CHECKS, results_path: str | None = None,
                          raise_on_stop: bool = False) -> DataFrame:
    """Freshness, duplicate and NULL-key checks of a job's sources; each run's results are stored.

    With ``raise_on_stop`` a failed check that is set to stop ends the job in error, before
    the steps after it write anything.
    """
    gate = dq.source_readiness({c.source: read_table(spark, root, c.source) for c in checks}, checks, process_date)
    stored = dq.append_results(gate.rows, results_path or run_folder(spark, "source_checks"))
    if raise_on_stop and gate.stop:
        raise dq.RunFailed(stored, gate.reasons)
    return stored


def dq_rule_violations(spark: SparkSession, root: str, quarantine_path: str | None = None) -> DataFrame:
    """How often each line id breaks each active rule.

    The failing lines themselves, each with the id of the rule, go to a quarantine table per run.
    """
    rules = _rules(spark, root)
    lines = read_table(spark, root, "retail_lines")
    target = quarantine_path or run_folder(spark, "quarantine")
    dq.failing_rows(lines, rules, tables=_reference_tables(spark, root, rules)).write.mode(
        "overwrite").parquet(target)
    return spark.read.parquet(target).groupBy("dq_config_id", "transaction_id").agg(
        F.count(F.lit(1)).alias("occurrences"))


# What the monthly sales report is asked for: every month of the history, every retail company.
SALES_MONTHS = [add_months(dt.date(2024, 7, 1), i) for i in range(24)]


def validate_monthly_sales(spark: SparkSession, root: str, months: list[dt.date] = SALES_MONTHS,
                           companies: Sequence[str] = RETAIL_COMPANIES) -> DataFrame:
    """Checks of the monthly company sales against what was requested, and an overall verdict."""
    sales = settle(monthly_company_sales(spark, root), "monthly_sales")
    return validate_result(sales, period="month", dims=["itc_company_id"], measure="amount",
                           keys=["itc_company_id", "month"], as_of=RUN_DATE, periods=months,
                           groups=[(company,) for company in companies])


def profile_volume(spark: SparkSession, root: str) -> DataFrame:
    """Rows, distinct customers and NULL ids per company and month of the raw lines."""
    lines = read_table(spark, root, "retail_lines")
    return lines.groupBy("itc_company_id", F.trunc("transaction_date", "month").alias("month")).agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("id").alias("customers"),
        F.count_if(F.col("id").isNull()).alias("null_ids"))


def profile_columns(spark: SparkSession, root: str) -> DataFrame:
    """NULL count and share and distinct count of every column of the raw lines.

    Every column is grouped on its own, so a scan reads one column and its values keep their
    type. An empty table gives a row of zeros per column.
    """
    lines = read_table(spark, root, "retail_lines")

    def profile(name: str) -> DataFrame:
        value = F.col(f"`{name}`")
        per_value = lines.groupBy(value.alias("value")).agg(F.count(F.lit(1)).alias("n"))
        return per_value.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("rows"),
                             F.coalesce(F.sum(F.when(F.col("value").isNull(), F.col("n"))), F.lit(0)).alias("null_count"),
                             F.count("value").alias("distinct_count")).withColumn("column_name", F.lit(name))

    per_column = functools.reduce(DataFrame.unionAll, map(profile, lines.columns))
    return per_column.select(
        "column_name", "rows", "null_count",
        F.when(F.col("rows") == 0, F.lit(0.0)).otherwise(F.round(F.col("null_count") * 100.0 / F.col("rows"), 2))
        .alias("null_pct"), "distinct_count")


def profile_categories(spark: SparkSession, root: str, columns: list[str] = CATEGORICAL) -> DataFrame:
    """Frequency and share of every value of the categorical columns, with quality flags."""
    lines = read_table(spark, root, "retail_lines")
    pairs = F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value"))
                                for c in columns])).alias("p")
    per = lines.select(pairs).select("p.*").groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("frequency"))
    total = lines.agg(F.count(F.lit(1)).alias("__all"))
    v = F.col("value")
    return (attach_totals(per, total)
            .select("column_name", "value", "frequency",
                    F.round(F.col("frequency") * 100.0 / F.col("__all"), 2).alias("pct"),
                    v.isNull().alias("is_null"),
                    F.coalesce(v != F.trim(v), F.lit(False)).alias("has_edge_space"),
                    F.coalesce(v != F.upper(v), F.lit(False)).alias("not_upper")))


def profile_numeric(spark: SparkSession, root: str) -> DataFrame:
    """Count, mean, min, max and approximate quartiles of the numeric columns per company."""
    lines = read_table(spark, root, "retail_lines").select(
        "itc_company_id", F.col("product_item_quantity").cast("double").alias("product_item_quantity"),
        F.col("product_item_dsct_amount").cast("double").alias("product_item_dsct_amount"),
        plain_decimal("product_item_gross_amount").cast("double").alias("gross"))
    names = ["product_item_quantity", "product_item_dsct_amount", "gross"]
    long = lines.select("itc_company_id", F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).alias("x")) for c in names])).alias("p")).select(
        "itc_company_id", "p.*").filter(F.col("x").isNotNull())
    q = F.percentile_approx("x", [0.25, 0.5, 0.75], 10000)
    out = long.groupBy("itc_company_id", "column_name").agg(
        F.count(F.lit(1)).alias("n"), F.avg("x").alias("mean"), F.min("x").alias("min"), F.max("x").alias("max"),
        q.alias("q"))
    return out.select("itc_company_id", "column_name", "n", "mean", "min", "max",
                      F.col("q")[0].alias("p25"), F.col("q")[1].alias("p50"), F.col("q")[2].alias("p75"))
