"""Which active customers of a company will not come back within 90 days.

A logistic model learns from earlier dates whose 90 days are over. Every fit is stored as a
new version, from which any date can be scored later.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators.retail import SALE_TYPES
from tessera.session import run_folder
from tessera.sources.sinks import path_exists, replace_partitions, settle
from tessera.sources.tables import read_table

HORIZON = 90
HISTORY = 365
TICKET_DAYS = (30, 90, 180, 365)
PHARMACY = "031"


def visit_days(lines: DataFrame, company: str) -> DataFrame:
    """Distinct sale tickets of known customers: id, day and tickets. Lines loaded twice change nothing."""
    sales = lines.filter(F.col("transaction_type").isin(*SALE_TYPES) & (F.col("itc_company_id") == company)
                         & F.col("id").isNotNull())
    return sales.select("id", F.col("transaction_date").alias("day"), "transaction_ticket").distinct().groupBy(
        "id", "day").agg(F.count("*").alias("tickets"))


def churn_features(visits: DataFrame, as_of: dt.date) -> DataFrame:
    """One row per customer with a visit in the 90 days before ``as_of``, from the year before it."""
    def within(days: int) -> Column:
        return F.col("day") >= F.lit(as_of - dt.timedelta(days=days)).cast("date")

    today = F.lit(as_of).cast("date")
    known = visits.filter(within(HISTORY) & (F.col("day") < today))
    rows = known.groupBy("id").agg(
        *[F.coalesce(F.sum(F.when(within(d), F.col("tickets"))), F.lit(0)).alias(f"tickets_{d}") for d in TICKET_DAYS],
        F.count("*").alias("days"), F.datediff(today, F.max("day")).alias("days_since"),
        F.datediff(today, F.min("day")).alias("days_known"))
    rows = rows.filter(F.col("days_since") <= HORIZON)
    # Days between visits, and how much longer than that the customer has been away.
    gap = (F.col("days_known") - F.col("days_since")) / F.greatest(F.col("days") - 1, F.lit(1))
    return rows.withColumns({"gap": gap, "overdue": F.col("days_since") / (gap + 1)})


def _inputs(features: DataFrame) -> list[Column]:
    return [F.log1p(F.col(c).cast("double")).alias(c) for c in features.columns if c != "id"]


def fit_churn(visits: DataFrame, as_of: dt.date, dates: int = 6, step: int = 30) -> PipelineModel:
    """Learns from ``dates`` earlier dates, ``step`` days apart; the last one's 90 days end before ``as_of``."""
    rows = None
    for back in range(dates):
        start = as_of - dt.timedelta(days=HORIZON + step * back)
        end = start + dt.timedelta(days=HORIZON)
        came = visits.filter((F.col("day") >= F.lit(start).cast("date")) & (F.col("day") < F.lit(end).cast("date")))
        features = churn_features(visits, start)
        part = features.join(came.select("id", F.lit(0.0).alias("label")).distinct(), "id", "left").select(
            *_inputs(features), F.coalesce("label", F.lit(1.0)).alias("label"))
        rows = part if rows is None else rows.union(part)
    rows = settle(rows, "churn_rows")
    names = [c for c in rows.columns if c != "label"]
    return Pipeline(stages=[VectorAssembler(inputCols=names, outputCol="features"),
                            LogisticRegression(regParam=1e-4, maxIter=200)]).fit(rows)


def save_version(spark: SparkSession, model: PipelineModel, folder: str) -> int:
    """Stores the model under the next free version number; a stored version is never written again."""
    version = 1
    while path_exists(spark, f"{folder}/version={version}"):
        version += 1
    model.write().save(f"{folder}/version={version}")
    return version


def churn_scores(spark: SparkSession, root: str, as_of: dt.date = dt.date(2026, 4, 1), company: str = PHARMACY,
                 path: str | None = None, version: int | None = None) -> DataFrame:
    """Each active customer's chance of no purchase in the 90 days from ``as_of``: run_date, id, probability.

    Nothing from ``as_of`` on is looked at. With ``version``, that stored model under ``path``
    scores and none is trained. The scores replace those of the same date in ``path``/scores.
    """
    target = path or run_folder(spark, "churn")
    lines = read_table(spark, root, "retail_lines").filter(F.col("transaction_date") < F.lit(as_of).cast("date"))
    visits = settle(visit_days(lines, company), "churn_visits")
    if version is None:
        version = save_version(spark, fit_churn(visits, as_of), f"{target}/models")
    model = PipelineModel.load(f"{target}/models/version={version}")
    features = churn_features(visits, as_of)
    scores = settle(model.transform(features.select("id", *_inputs(features))).select(
        F.lit(as_of).cast("date").alias("run_date"), "id",
        F.round(vector_to_array("probability")[1], 6).alias("probability")), "churn_scores")
    replace_partitions(scores, f"{target}/scores", ["run_date"], big_partitions=True)
    return scores
