"""Retail item lines: sale lines, tickets and their shared conventions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.functions.scalars import month_start, plain_decimal, upper_trim

SALE_TYPES = ("VENTA", "VENTAS")
EXCLUDED_TYPES = ("DEVOLUCION", "ANULACION")
LINE_KEY = "transaction_id"


def distinct_lines(lines: DataFrame, key: str = LINE_KEY) -> DataFrame:
    """Drop lines loaded more than once.

    Repeated loads are exact copies that share their line id, so a distinct over the
    columns a job reads (the line id among them) keeps exactly one row per line while
    shuffling only those columns. It plans as a hash aggregate that combines copies on
    the map side; a keyed ``dropDuplicates`` would need sort-based ``first()`` buffers.
    """
    if key not in lines.columns:
        raise ValueError(f"{key} must be among the columns to dedup lines")
    return lines.distinct()


def sales_lines(lines: DataFrame, columns: Sequence[str] | None = None,
                sale_types: Sequence[str] = SALE_TYPES) -> DataFrame:
    """Distinct sale lines with ``amount`` (parsed money, NULL when unreadable) and ``month``.

    ``columns`` narrows the read to what the job needs; the type filter is pushed to
    the Parquet scan before the dedup shuffle.
    """
    df = lines.filter(F.col("transaction_type").isin(*sale_types))
    if columns is not None:
        need = list(dict.fromkeys([LINE_KEY, "transaction_date", "product_item_gross_amount", *columns]))
        df = df.select(*need)
    df = distinct_lines(df)
    return df.withColumns({
        "amount": plain_decimal("product_item_gross_amount"),
        "month": month_start("transaction_date"),
    })


def with_channel(df: DataFrame, col: str = "channel") -> DataFrame:
    """Normalise the sales channel (``'presencial '`` -> ``'PRESENCIAL'``)."""
    return df.withColumn(col, upper_trim(col))


def net_tickets(lines: DataFrame, excluded_types: Sequence[str] = EXCLUDED_TYPES) -> DataFrame:
    """Item lines to tickets without returns or voids.

    gross skips unreadable amounts (NULL when all are), discount skips NULLs (0 when
    all are), net = gross - discount.
    """
    df = distinct_lines(
        lines.filter(~F.col("transaction_type").isin(*excluded_types))
        .select(LINE_KEY, "transaction_ticket", "id", "itc_company_id", "transaction_date",
                "product_item_quantity", "product_item_gross_amount", "product_item_dsct_amount"))
    df = df.withColumn("gross_line", plain_decimal("product_item_gross_amount"))
    out = df.groupBy("transaction_ticket").agg(
        F.max("id").alias("id"),
        F.max("itc_company_id").alias("itc_company_id"),
        F.max("transaction_date").alias("transaction_date"),
        F.count(F.lit(1)).alias("lines"),
        F.sum("product_item_quantity").cast("decimal(22,3)").alias("quantity"),
        F.sum("gross_line").alias("gross"),
        F.coalesce(F.sum("product_item_dsct_amount"), F.lit(0)).alias("discount"),
        F.count_if(F.col("gross_line").isNull()).alias("bad_amounts"),
    )
    return out.select(
        "transaction_ticket", "id", "itc_company_id", "transaction_date", "lines", "quantity",
        F.col("gross").cast("decimal(18,2)").alias("gross"),
        F.col("discount").cast("decimal(18,2)").alias("discount"),
        (F.col("gross") - F.col("discount")).cast("decimal(18,2)").alias("net"),
        "bad_amounts")
