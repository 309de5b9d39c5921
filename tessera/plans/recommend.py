"""Category recommendations per value tier: one implicit-feedback ALS model per tier."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators.recommend import dense_index, score_segments, train_segment_models
from tessera.operators.retail import sales_lines
from tessera.plans.customer_features import value_tier_segmentation
from tessera.plans.retail_reports import _between
from tessera.session import run_folder, workspace
from tessera.sources.tables import read_table

D = dt.date


def feedback(spark: SparkSession, root: str, start: dt.date, end: dt.date) -> DataFrame:
    """Distinct tickets per (customer, category) in the training range: the implicit signal."""
    lines = sales_lines(read_table(spark, root, "retail_lines"), ["id", "product_category", "transaction_ticket"])
    lines = lines.filter(F.col("id").isNotNull() & F.col("product_category").isNotNull()
                         & _between("transaction_date", start, end))
    return lines.groupBy("id", "product_category").agg(F.count_distinct("transaction_ticket").alias("rating"))


def recommend_by_segment(spark: SparkSession, root: str, start: dt.date = D(2025, 7, 1),
                         end: dt.date = D(2026, 5, 31), run_date: dt.date = D(2026, 7, 1), k: int = 3,
                         model_root: str | None = None) -> DataFrame:
    """Train one ALS model per value tier, save them under the run date, then score from the saved models."""
    tiers = value_tier_segmentation(spark, root, as_of=run_date).select("id", F.col("tier").alias("segment"))
    fb = feedback(spark, root, start, end).join(tiers, "id", "inner")
    users = dense_index(fb, "id", "user")
    items = dense_index(fb, "product_category", "item")
    data = fb.join(users, "id").join(items, "product_category").select(
        "segment", "user", "item", F.col("rating").cast("float").alias("rating"))
    workspace(spark)
    data = data.checkpoint(eager=True)
    segments = sorted(r[0] for r in data.select("segment").distinct().collect())
    root_path = model_root or run_folder(spark, f"models/{run_date:%Y%m%d}")
    paths = train_segment_models(data, segments, root_path)
    who = data.select("user", "segment").distinct()
    recs = score_segments(spark, who, paths, k)
    out = (recs.join(users, "user").join(items, "item")
           .join(tiers.select("id", F.col("segment").alias("tier")), "id"))
    return out.select("id", "tier", "rank", F.col("product_category").alias("category"), "score")
