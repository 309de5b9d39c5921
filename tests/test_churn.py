"""Churn scores: as good as counting tickets, calibrated, stored in versions and blind to what comes later."""

from __future__ import annotations

import os

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from tessera.plans.churn import churn_scores
from tessera.session import run_folder
from tessera.sources.tables import read_table
from tests.conftest import data_root, rows_of_spark


def test_beats_ticket_counts_and_is_calibrated(spark):
    root = os.path.join(data_root(), "sf0.1")
    scores = churn_scores(spark, root)
    sales = read_table(spark, root, "retail_lines").filter(
        "transaction_type in ('VENTA', 'VENTAS') and itc_company_id = '031' and id is not null")
    before, after = sales.filter("transaction_date < '2026-04-01'"), sales.filter(
        "transaction_date between '2026-04-01' and '2026-06-29'")
    tickets = before.groupBy("id").agg((-F.count_distinct("transaction_ticket")).cast("double").alias("fewest"))
    rows = scores.join(tickets, "id").join(after.select("id", F.lit(0.0).alias("left")).distinct(), "id", "left").fillna(
        1.0, ["left"]).cache()
    active = before.filter("transaction_date >= '2026-01-01'").select("id").distinct().count()
    assert rows.count() == scores.count() == active >= 500
    area = {c: BinaryClassificationEvaluator(rawPredictionCol=c, labelCol="left").evaluate(rows)
            for c in ("probability", "fewest")}
    assert area["probability"] >= 0.95 * area["fewest"]
    mean, share = rows.agg(F.avg("probability"), F.avg("left")).first()
    assert 0.8 * share <= mean <= 1.25 * share


def test_versions_and_later_data(spark, small_root):
    target, cut = run_folder(spark, "churn_test"), run_folder(spark, "churn_cut")
    read_table(spark, small_root, "retail_lines").filter("transaction_date < '2026-04-01'").write.parquet(
        f"{cut}/retail_lines.parquet")
    first = rows_of_spark(churn_scores(spark, small_root, path=target))
    assert rows_of_spark(churn_scores(spark, cut, path=target)) == first  # a second version
    assert rows_of_spark(churn_scores(spark, cut, path=target, version=1)) == first
    assert len(os.listdir(f"{target}/models".removeprefix("file:"))) == 2
    assert rows_of_spark(spark.read.parquet(f"{target}/scores").select("id", "probability")) == sorted(
        r[1:] for r in first)
