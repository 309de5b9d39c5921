"""The daily retail job: a table of item lines, and monthly sales that stay right when lines arrive late.

Both tables are partitioned by company and month of sale. A load day brings lines of any
month; only the monthly figures those lines touch are computed again, from the stored lines
of just these partitions.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.scalars import month_start
from tessera.operators.quality import RunFailed
from tessera.operators.retail import LINE_KEY, SALE_TYPES, distinct_lines
from tessera.plans.retail_reports import company_months
from tessera.session import run_folder
from tessera.sources.sinks import (partition_keys, read_partitioned, read_partitions, replace_partitions, settle,
                                   write_table)
from tessera.sources.tables import read_table

D = dt.date
PARTITION = ["itc_company_id", "month"]


def _with_month(lines: DataFrame) -> DataFrame:
    return lines.withColumn("month", month_start("transaction_date"))


def start_tables(lines: DataFrame, path: str) -> None:
    """Creates ``lines`` and ``monthly_sales`` under ``path`` from raw item lines, each line once."""
    stored = _with_month(distinct_lines(lines))
    write_table(stored, f"{path}/lines", partition_by=PARTITION)
    table = read_partitioned(lines.sparkSession, f"{path}/lines", stored.schema)
    replace_partitions(company_months(table.drop("month")), f"{path}/monthly_sales", PARTITION)


def monthly_sales(spark: SparkSession, lines: DataFrame, path: str) -> DataFrame:
    """The stored monthly sales; ``lines`` only gives the types."""
    return read_partitioned(spark, f"{path}/monthly_sales", company_months(lines).schema)


def load_lines(spark: SparkSession, batch: DataFrame, path: str) -> tuple[int, int]:
    """Adds a batch of raw lines and refreshes the monthly sales they touch: lines added, groups refreshed.

    Lines that are stored already are left out, so a repeated load changes nothing. The monthly
    figures are written before the lines: a load that breaks off in between finds the same
    lines new when it is repeated, and computes the same figures again.
    """
    batch = settle(_with_month(distinct_lines(batch)), "retail_batch")
    days = batch.agg(F.min("process_date"), F.max("process_date")).first()
    stored = read_partitions(spark, f"{path}/lines", batch.schema, PARTITION, partition_keys(batch, PARTITION))
    known = stored.filter(F.col("process_date").between(*map(F.lit, days))).select(LINE_KEY)
    new = settle(batch.join(known, LINE_KEY, "left_anti").select(batch.columns), "retail_new_lines")
    groups = partition_keys(new.filter(F.col("transaction_type").isin(*SALE_TYPES)), PARTITION)
    if groups:
        touched = spark.createDataFrame(groups, new.select(*PARTITION).schema)
        before = read_partitions(spark, f"{path}/lines", batch.schema, PARTITION, groups)
        lines = before.unionByName(new).join(F.broadcast(touched), PARTITION, "left_semi").drop("month")
        replace_partitions(company_months(lines), f"{path}/monthly_sales", PARTITION)
    added = write_table(new, f"{path}/lines", partition_by=PARTITION, mode="append").rows_written
    return added, len(groups)


def run_days(spark: SparkSession, lines: DataFrame, days: list[dt.date], path: str,
             raise_on_failure: bool = False) -> DataFrame:
    """Loads each day's lines into the tables under ``path``, in order, and reports on every day.

    A day without lines of its own or of the day before is STOPPED: its files are late, and
    nothing is written. Later days are then SKIPPED. With ``raise_on_failure`` such a run ends in
    error (``RunFailed``, which carries the report).
    """
    def total() -> Decimal:
        return monthly_sales(spark, lines, path).agg(F.sum("amount")).first()[0] or Decimal(0)

    report, status, sales = [], "SUCCESS", total()
    for day in days:
        read = written = groups = 0
        if status != "SUCCESS":
            status = "SKIPPED"
        else:
            arrived = dict(lines.filter(F.col("process_date").between(
                F.lit(day - dt.timedelta(days=1)), F.lit(day))).groupBy("process_date").count().collect())
            if not arrived:
                status = "STOPPED"
            elif read := arrived.get(day, 0):
                written, groups = load_lines(spark, lines.filter(F.col("process_date") == F.lit(day)), path)
                sales = total() if groups else sales
        report.append((day, status, read, written, groups, sales))
    out = spark.createDataFrame(report, "load_date date, status string, rows_read bigint, rows_written bigint, "
                                        "groups_refreshed bigint, sales_total decimal(18,2)")
    if raise_on_failure and status != "SUCCESS":
        raise RunFailed(out, "the daily retail run did not succeed")
    return out


def retail_daily_run(spark: SparkSession, root: str, first: dt.date = D(2026, 6, 24), last: dt.date = D(2026, 6, 30),
                     path: str | None = None, raise_on_failure: bool = False) -> DataFrame:
    """The daily retail job over a range of load days, starting from all lines loaded before ``first``."""
    lines, target = read_table(spark, root, "retail_lines"), path or run_folder(spark, "retail_daily")
    start_tables(lines.filter(F.col("process_date") < F.lit(first)), target)
    days = [first + dt.timedelta(days=i) for i in range((last - first).days + 1)]
    return run_days(spark, lines, days, target, raise_on_failure)
