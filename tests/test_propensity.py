"""Purchase chances: better than counting tickets, calibrated, and blind to what comes later."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from tessera.plans import propensity
from tessera.plans.propensity import KEY, category_tickets, purchase_propensity
from tessera.session import run_folder
from tessera.sources.sinks import settle
from tessera.sources.tables import read_table
from tests.conftest import data_root, rows_of_spark


def test_beats_ticket_counts_and_is_calibrated(spark):
    root = os.path.join(data_root(), "sf0.01")
    scores = settle(purchase_propensity(spark, root), "scores")
    tickets = category_tickets(read_table(spark, root, "retail_lines"))
    bought = tickets.filter("day >= '2026-06-01'").select(*KEY, F.lit(1.0).alias("bought")).distinct()
    counts = tickets.filter("day between '2025-06-01' and '2026-05-31'").groupBy(KEY).agg(
        F.count("*").cast("double").alias("tickets"))
    rows = scores.join(bought, KEY, "left").join(counts, KEY, "left").fillna(0.0).cache()
    area = {c: BinaryClassificationEvaluator(rawPredictionCol=c, labelCol="bought").evaluate(rows)
            for c in ("probability", "tickets")}
    assert area["probability"] >= area["tickets"]
    mean, share = rows.agg(F.avg("probability"), F.avg("bought")).first()
    assert share / 2 <= mean <= share * 2
    customers, categories, top = scores.agg(F.count_distinct("id"), F.count_distinct("category"), F.sum("top_category")).first()
    assert scores.count() == customers * categories and top == customers == counts.select("id").distinct().count()


def test_later_data_changes_no_score(spark, odd_root):
    cut = run_folder(spark, "propensity_test")
    for table, day in (("retail_lines", "transaction_date"), ("browse_events", "event_ts")):
        read_table(spark, odd_root, table).filter(F.col(day) < "2026-06-01").write.parquet(f"{cut}/{table}.parquet")
    assert rows_of_spark(purchase_propensity(spark, cut)) == rows_of_spark(purchase_propensity(spark, odd_root))


def test_the_months_learned_from_are_joined_one_at_a_time(spark, odd_root, monkeypatch):
    plans = []

    def watched(df, name):
        plans.append((name, df._jdf.queryExecution().optimizedPlan().toString()))
        return settle(df, name)

    monkeypatch.setattr(propensity, "settle", watched)
    tickets = category_tickets(read_table(spark, odd_root, "retail_lines"))
    events = propensity.customer_events(read_table(spark, odd_root, "browse_events"))
    propensity.fit_propensity(tickets, events, dt.date(2026, 6, 1), months=2)
    rows = [plan for name, plan in plans if name == "propensity_rows"]
    assert len(rows) == 2 and not any("Union" in plan for plan in rows)
