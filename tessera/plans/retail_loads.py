"""Loading and handing over retail lines: the typed master table, range extracts, partner exports."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, StructField, StructType

from tessera.functions.scalars import plain_decimal, yyyymmdd
from tessera.operators.quality import require_rows
from tessera.operators.retail import distinct_lines
from tessera.plans.customer_data import current_identity
from tessera.plans.retail_reports import _between
from tessera.session import run_folder
from tessera.sources.sinks import add_columns, export_text, read_partitioned, scan_range, write_table
from tessera.sources.tables import read_table

D = dt.date


def retail_lines_typed(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """Raw item lines conformed to the typed master schema and written partitioned by month."""
    raw = read_table(spark, root, "retail_lines")
    typed = raw.withColumns({
        "product_item_gross_amount": plain_decimal("product_item_gross_amount", max_fraction_digits=2),
        "transaction_date_number": yyyymmdd("transaction_date"),
    })
    extra = StructType([StructField("product_item_itc_dsct_amount", DecimalType(18, 2)),
                        StructField("product_item_foh_dsct_amount", DecimalType(18, 2))])
    typed = add_columns(typed, extra).withColumns({
        "record_source": F.lit("RETAIL_FEED"), "load_date": F.current_timestamp()})
    cols = typed.columns
    stored = typed.withColumn("transaction_month", F.date_format("transaction_date", "yyyyMM"))
    target = path or run_folder(spark, "retail_lines_typed")
    write_table(stored, target, partition_by=["transaction_month"], sort_by=["id"])
    return read_partitioned(spark, target, stored.schema).select(*cols)


def retail_range_extract(spark: SparkSession, root: str, start: dt.date = D(2026, 1, 1),
                         end: dt.date = D(2026, 3, 31)) -> DataFrame:
    """Every item line of an inclusive date range, as stored (the range filter reaches the scan)."""
    return scan_range(read_table(spark, root, "retail_lines"), "transaction_date", start, end)


def shared_period_export(spark: SparkSession, root: str, period: str = "202605", path: str | None = None) -> DataFrame:
    """One month of lines as text for a partner, the customer id swapped for a surrogate key."""
    start = dt.datetime.strptime(period + "01", "%Y%m%d").date()
    end = (start.replace(day=28) + dt.timedelta(days=4)).replace(day=1) - dt.timedelta(days=1)
    raw = read_table(spark, root, "retail_lines")
    lines = distinct_lines(raw.filter(_between("transaction_date", start, end)))
    require_rows(lines, f"period {period}")
    ident = current_identity(spark, root)
    # Surrogate: the smallest party id by numeric value (text breaks ties).
    smallest = F.min(F.struct(F.col("party_id").try_cast("decimal(38,0)").alias("n"), F.col("party_id").alias("p")))
    surrogate = ident.groupBy("id").agg(smallest.alias("b")).select("id", F.col("b.p").alias("customer_key"))
    j = lines.join(surrogate, "id", "left")
    cols = [c for c in raw.columns if c != "id"]
    out = export_text(j.select(*cols, F.coalesce("customer_key", F.lit("0")).alias("customer_key"),
                               F.lit(period).alias("period")))
    target = path or run_folder(spark, f"partner_export/{period}")
    out.write.mode("overwrite").parquet(target)
    return spark.read.parquet(target)
