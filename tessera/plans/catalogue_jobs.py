"""Free texts matched with a large catalogue of names: coupon labels and employers; coupon campaigns."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators.features import add_months
from tessera.operators.matching import names_within, nearest_names
from tessera.session import run_folder
from tessera.sources.sinks import settle, write_table
from tessera.sources.tables import read_table


def label_key(text: str) -> Column:
    """Upper-case letters and single spaces only, so that case, digits, accents and punctuation do not matter."""
    return F.trim(F.regexp_replace(F.regexp_replace(F.upper(text), "[^A-ZÑ ]", ""), " +", " "))


def coupon_labelling(spark: SparkSession, root: str, max_distance: int = 2, path: str | None = None) -> DataFrame:
    """Every coupon with its catalogue label: the same key, else the nearest within ``max_distance``.

    Stores the tables ``labelled`` (all coupons) and ``unlabelled`` (those left for review)
    under ``path``, and returns the first.
    """
    coupons = read_table(spark, root, "coupon_campaigns").select(
        "coupon_id", "month", "itc_company_id", label_key("description").alias("key")).distinct()
    coupons = settle(coupons, "coupons")
    # One row stands for each catalogue key: the smallest name, then the smallest group, NULL last.
    entry = F.struct("name", F.col("name_group").isNull().alias("no_group"), "name_group")
    catalogue = settle(read_table(spark, root, "name_catalogue").filter("kind = 'COUPON'").withColumn(
        "name_key", label_key("name")).filter("name_key != ''").groupBy("name_key").agg(F.min(entry).alias("entry")),
        "coupon_catalogue")
    keys = coupons.filter("key != ''").select("key").distinct()
    exact = keys.join(catalogue, F.col("key") == F.col("name_key")).select("key", "entry", F.lit(0).alias("distance"))
    near = nearest_names(keys.join(catalogue, F.col("key") == F.col("name_key"), "left_anti"), "key",
                         catalogue, "name_key", max_distance)
    near = near.join(catalogue, "name_key").groupBy("key").agg(
        F.min("entry").alias("entry"), F.first("distance").alias("distance"))
    source = F.when(F.col("distance") == 0, "EXACTO").when(F.col("distance") > 0, "FUZZY")
    labelled = coupons.join(exact.union(near), "key", "left").select(
        "coupon_id", "month", "itc_company_id", "key", F.col("entry.name").alias("label"),
        F.col("entry.name_group").alias("label_group"), source.alias("source"), "distance")
    target = path or run_folder(spark, "coupon_labels")
    write_table(labelled, f"{target}/labelled")
    stored = spark.read.schema(labelled.schema).parquet(f"{target}/labelled")
    write_table(stored.filter("label is null"), f"{target}/unlabelled")
    return stored


def coupon_campaign_alerts(spark: SparkSession, root: str, month: dt.date = dt.date(2026, 6, 1)) -> DataFrame:
    """Coupon campaigns of ``month`` and the month before, with flags for those that need attention.

    A campaign is one coupon text of a company and campaign type. It is flagged when its
    coupons are used less than last month, when more are issued but fewer used, and when it
    costs more than it sells. Missing figures add nothing to a sum.
    """
    coupons = read_table(spark, root, "coupon_campaigns").filter(F.col("month").isin(month, add_months(month, -1))).select(
        "coupon_id", "month", "itc_company_id", "campaign_type", label_key("description").alias("key"), "sales_amount",
        "cost_amount", "uses", "issued").distinct().filter("key != ''")
    now = F.col("month") == F.lit(month).cast("date")
    both = now & F.col("uses").isNotNull() & F.col("issued").isNotNull()

    def total(column: str, when: Column) -> Column:
        return F.coalesce(F.sum(F.when(when, F.col(column))), F.lit(0))

    sums = coupons.groupBy("key", "itc_company_id", "campaign_type").agg(
        total("sales_amount", now).cast("decimal(18,2)").alias("sales"),
        total("sales_amount", ~now).cast("decimal(18,2)").alias("prior_sales"),
        total("uses", now).alias("uses"), total("uses", ~now).alias("prior_uses"),
        total("issued", now).alias("issued"), total("issued", ~now).alias("prior_issued"),
        (total("sales_amount", now) - total("cost_amount", now)).cast("decimal(18,2)").alias("margin"),
        F.try_divide(100.0 * total("uses", both), total("issued", both)).alias("redemption_pct"))
    fewer = F.col("uses") < F.col("prior_uses")
    return sums.select("*", fewer.alias("fewer_uses"),
                       (fewer & (F.col("issued") > F.col("prior_issued"))).alias("issued_up_uses_down"),
                       (F.col("margin") < 0).alias("loss"))


def payroll_prospects(spark: SparkSession, root: str) -> DataFrame:
    """People whose account movements name an employer of the catalogue, with their deposits."""
    employers = read_table(spark, root, "name_catalogue").filter("kind = 'EMPLOYER'").withColumn(
        "employer", F.upper(F.trim("name"))).filter("employer != ''").groupBy("employer").agg(
        F.array_sort(F.collect_set("name_group")).alias("lines_of_business"),
        F.count_distinct("legal_name").alias("legal_entities"))
    employers = settle(employers, "employers")
    paid = F.col("amount") > 0
    # Summed per person and text first, so that a text many people share stays small in the join.
    movements = read_table(spark, root, "account_movements").filter("id is not null and description is not null").select(
        "movement_id", "id", F.upper("description").alias("text"), "amount", "movement_date").distinct().groupBy(
        "id", "text").agg(F.count("*").alias("movements"), F.count_if(paid).alias("deposits"),
                          F.sum(F.when(paid, F.col("amount"))).alias("amount"), F.max("movement_date").alias("last_date"))
    movements = settle(movements, "movement_texts")
    found = names_within(movements, "text", employers, "employer")
    sums = movements.join(found, "text").groupBy("id", "employer").agg(
        F.sum("movements").alias("movements"), F.sum("deposits").alias("deposits"),
        F.coalesce(F.sum("amount"), F.lit(0)).cast("decimal(18,2)").alias("deposit_amount"),
        F.max("last_date").alias("last_date"))
    return sums.join(employers, "employer").select("id", "employer", "lines_of_business", "legal_entities", "movements",
                                                   "deposits", "deposit_amount", "last_date")
