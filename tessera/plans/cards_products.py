"""Card merchant matching and the product master built from snapshot feeds."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.scalars import merchant_key
from tessera.operators import masters
from tessera.operators.matching import canonicalize, contains_join, match_labels
from tessera.session import run_folder, workspace
from tessera.sources.sinks import path_exists
from tessera.sources.tables import read_table

# Merchant spellings (normalised keys) and their canonical names.
MERCHANT_SYNONYMS = {"FARM SOL": "FARMACIA SOL", "T NOVA": "TIENDAS NOVA", "HOGARPLUS": "HOGAR PLUS"}
# Employers and partners whose names identify payroll or partner movements.
EMPLOYER_NAMES = ["ACME SAC", "FARMACIA SOL", "TIENDAS NOVA"]
# Merchant catalog for labelling card movements.
MERCHANT_CATALOG = ["FARMACIA SOL", "TIENDAS NOVA", "HOGAR PLUS", "SUPERMERCADO ALBA", "ELECTRO ORION"]

PRODUCT_KEY = "product_item_id"
TRACKED = ["itc_company_id", "product_item_sku", "brand_name", "jq1_value", "jq2_value", "jq3_value",
           "jq4_value", "list_price", "essential_flag"]


def _merchants(spark: SparkSession, root: str) -> DataFrame:
    """Distinct merchant spellings with their row counts (the only thing the matchers need)."""
    return read_table(spark, root, "card_spend").groupBy("merchant_name").agg(F.count(F.lit(1)).alias("rows"))


def merchant_canonical_names(spark: SparkSession, root: str) -> DataFrame:
    """Canonical merchant name per spelling via the synonym list; unlisted names are kept."""
    m = _merchants(spark, root).withColumn("key", merchant_key("merchant_name"))
    out = canonicalize(m, "key", MERCHANT_SYNONYMS, "merchant_name")
    return out.select("merchant_name", "key", "canonical", "replaced", "rows")


def payroll_employer_match(spark: SparkSession, root: str) -> DataFrame:
    """Customers whose card movements mention a listed employer or partner, with movement counts."""
    cards = read_table(spark, root, "card_spend").filter(F.col("id").isNotNull()).select(
        "id", "merchant_name", "amount")
    hits = contains_join(cards, "merchant_name", EMPLOYER_NAMES)
    return hits.groupBy("id", "name").agg(F.count(F.lit(1)).alias("movements"),
                                          F.count_if(F.col("amount") < 0).alias("credits"))


def merchant_label_match(spark: SparkSession, root: str, max_distance: int = 2) -> DataFrame:
    """Label merchant keys with catalog names: exact, else nearest within ``max_distance``, else none."""
    keyed = _merchants(spark, root).withColumn("key", merchant_key("merchant_name"))
    per_key = keyed.groupBy("key").agg(F.sum("rows").alias("rows"))
    labels = match_labels(per_key, "key", MERCHANT_CATALOG, max_distance)
    return labels.join(per_key, "key").select("key", "label", "method", "distance", "rows")


def _feed(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "product_feed")


def product_master_versions(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """Versioned product master from all feed snapshots, with validity dates and current flag.

    Versions that the history table lacks are appended, so a rerun adds nothing; validity
    is derived on read.
    """
    versions = masters.build_versions(_feed(spark, root), PRODUCT_KEY, TRACKED)
    target = path or run_folder(spark, "product_master")
    if path_exists(spark, target):
        stored = spark.read.parquet(target).select(PRODUCT_KEY, "valid_from")
        versions = versions.join(stored, [PRODUCT_KEY, "valid_from"], "left_anti").select(versions.columns)
        workspace(spark)
        versions = versions.checkpoint(eager=True)
    versions.write.mode("append").parquet(target)
    stored = masters.with_validity(spark.read.parquet(target), PRODUCT_KEY)
    return stored.select(PRODUCT_KEY, "valid_from", "valid_to", "is_current", "change_type", "change_hash", *TRACKED)


def product_change_detection(spark: SparkSession, root: str, snapshot: dt.date = dt.date(2026, 5, 31)) -> DataFrame:
    """Products of one snapshot labelled new, modified or unchanged against the earlier master."""
    feed = _feed(spark, root)
    lit = F.lit(snapshot).cast("date")
    master = masters.build_versions(feed.filter(F.col("snapshot_date") < lit), PRODUCT_KEY, TRACKED)
    source = feed.filter(F.col("snapshot_date") == lit).select(PRODUCT_KEY, *TRACKED).distinct()
    return masters.detect_changes(source, master, PRODUCT_KEY, TRACKED)


def product_current_upsert(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """Current product table after upserting every snapshot in date order.

    Each snapshot rewrites only the key buckets it touches. The snapshot dates are a
    short list read to the driver to drive the loop.
    """
    feed = _feed(spark, root)
    target = path or run_folder(spark, "product_current")
    dates = [r[0] for r in feed.select("snapshot_date").distinct().orderBy("snapshot_date").collect()]
    for d in dates:
        batch = (feed.filter(F.col("snapshot_date") == F.lit(d).cast("date"))
                 .select(PRODUCT_KEY, F.col("snapshot_date").alias("last_snapshot_date"), *TRACKED).distinct())
        masters.upsert_table(spark, batch, target, PRODUCT_KEY)
    out = spark.read.option("basePath", target).parquet(target)
    return out.select(PRODUCT_KEY, "last_snapshot_date", *TRACKED)
