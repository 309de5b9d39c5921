"""The customer mart: one wide row per valid customer, written clustered by id.

Built as one plan over a single stage: sale lines deduplicated, narrowed and summed
to (customer, ticket, day, channel, category), then checkpointed. Every block --
tier, channel, current and prior features, monthly history, nested category spend
-- is a ``groupBy(id)`` of that stage, so the blocks come out hash-partitioned by id
and join to the person base without further shuffles of the lines.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.scalars import upper_trim
from tessera.operators import aggregates as agg
from tessera.operators import features as feat
from tessera.operators.features import MONEY, add_months
from tessera.operators.persons import demographics
from tessera.operators.retail import sales_lines
from tessera.plans.consent_jobs import backfilled_events
from tessera.plans.customer_attributes import segment_history
from tessera.plans.customer_data import best_contacts, current_identity
from tessera.operators.consent import current_status
from tessera.plans.retail_reports import _between
from tessera.session import run_folder, workspace
from tessera.sources.sinks import write_table
from tessera.sources.tables import read_table

D = dt.date


def customer_mart(spark: SparkSession, root: str, as_of: dt.date = D(2026, 7, 1)) -> DataFrame:
    """The mart as a plan: persons of the current identity map with all customer blocks."""
    start_prior = add_months(as_of, -24)
    end = as_of - dt.timedelta(days=1)
    lines = sales_lines(read_table(spark, root, "retail_lines"),
                        ["id", "itc_company_id", "channel", "product_category", "transaction_ticket"])
    lines = (lines.filter(F.col("id").isNotNull() & _between("transaction_date", start_prior, end))
             .withColumn("channel", upper_trim("channel")))
    # The one stage every block reads: lines summed to (customer, ticket, day, channel,
    # category) -- several lines per ticket collapse -- cut from the plan by a checkpoint.
    grain = lines.groupBy("id", "transaction_ticket", "transaction_date", "month", "channel", "product_category").agg(
        F.sum("amount").alias("amount"))
    workspace(spark)
    lines = grain.checkpoint(eager=True)
    cur_start = add_months(as_of, -12)
    cur = lines.filter(F.col("transaction_date") >= F.lit(cur_start).cast("date"))

    people = demographics(read_table(spark, root, "person_profile"), end)
    valid = current_identity(spark, root).select("id").distinct()
    base = people.join(valid, "id", "left_semi")

    amounts = cur.groupBy("id").agg(F.sum("amount").alias("amount"))
    tiers = feat.value_tiers(amounts, 10000.0).select("id", "tier")

    blocks = cur.groupBy("id").agg(
        F.sum("amount").cast(MONEY).alias("amount_12m"),
        F.count_distinct("transaction_ticket").alias("tickets_12m"),
        F.count_distinct(F.when(F.col("channel") == "ONLINE", F.col("transaction_ticket"))).alias("digital_tickets"),
        F.count_distinct(F.when(F.col("channel") == "PRESENCIAL", F.col("transaction_ticket"))).alias("store_tickets"))
    blocks = feat.channel_segment(blocks).withColumn(
        "is_omnichannel", (F.col("segment") == "OMNICANAL").cast("int"))
    prior = lines.filter(F.col("transaction_date") < F.lit(cur_start).cast("date")).groupBy("id").agg(
        F.sum("amount").cast(MONEY).alias("amount_prior_12m"),
        F.count_distinct("transaction_ticket").alias("tickets_prior_12m"))

    months = [add_months(as_of, -13 + i) for i in range(13)]
    hist_lines = lines.filter(F.col("month") >= F.lit(months[0]).cast("date"))
    flags = {f"b_{m:%Y%m}": F.col("month") == F.lit(m).cast("date") for m in months}
    flags.update({f"o_{m:%Y%m}": (F.col("month") == F.lit(m).cast("date")) & (F.col("channel") == "ONLINE")
                  for m in months})
    history = agg.pivot_flags(hist_lines, "id", flags)
    segments = segment_history(lines, add_months(as_of, -1))

    per_cat = (cur.withColumn("category", F.coalesce("product_category", F.lit("SIN CATEGORIA")))
               .groupBy("id", "category").agg(F.sum("amount").cast(MONEY).alias("amount"),
                                                F.count_distinct("transaction_ticket").alias("tickets")))
    nested = per_cat.groupBy("id").agg(
        F.sort_array(F.collect_list(F.struct("category", "amount", "tickets"))).alias("categories"))

    status = current_status(backfilled_events(read_table(spark, root, "consent_landing"),
                                              read_table(spark, root, "party_identity")))
    consent = status.groupBy("id").agg(F.max(F.col("is_granted").cast("int")).alias("has_consent"))
    email = (best_contacts(read_table(spark, root, "contact_points")).filter(F.col("contact_type") == "EMAIL")
             .select("id", F.lit(1).alias("has_best_email")))

    mart = (base.join(tiers, "id", "left").join(blocks, "id", "left").join(prior, "id", "left")
            .join(history, "id", "left").join(segments, "id", "left").join(nested, "id", "left").join(consent, "id", "left")
            .join(email, "id", "left"))
    zero_cols = ["tickets_12m", "digital_tickets", "store_tickets", "is_omnichannel", "has_consent", "has_best_email",
                 *flags.keys(), *[c for c in segments.columns if c != "id"]]
    mart = mart.fillna(0, zero_cols).withColumns({
        "amount_12m": F.coalesce("amount_12m", F.lit(0).cast(MONEY)),
        "amount_change": (F.col("amount_12m") - F.col("amount_prior_12m")).cast(MONEY),
        "snapshot_month": F.lit(as_of).cast("date"),
    })
    return mart


def customer_mart_build(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """Build the mart and write it clustered by id (range-partitioned, sorted within files)."""
    mart = customer_mart(spark, root)
    target = path or run_folder(spark, "customer_mart")
    write_table(mart, target, cluster_by=["id"])
    return spark.read.parquet(target)
