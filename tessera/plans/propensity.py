"""How likely each customer is to buy from each product category in the coming month.

A logistic model learns from past months: what was known before a month began, against what
was bought in it. The same features, taken today, give the chances for the month ahead.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators.features import add_months
from tessera.operators.retail import SALE_TYPES
from tessera.session import run_folder
from tessera.sources.sinks import settle
from tessera.sources.tables import read_table

D = dt.date
TICKET_MONTHS = (1, 3, 6, 12)
ACTIONS = ("view", "add_to_cart", "purchase")
EVENT_DAYS = (7, 30)
KEY = ["id", "category"]


def _since(column: str, day: dt.date) -> Column:
    return F.col(column) >= F.lit(day).cast("date")


def category_tickets(lines: DataFrame) -> DataFrame:
    """Raw item lines to one row per customer, category and ticket: id, category, ticket, day."""
    # Lines loaded twice fall into the same ticket.
    sales = lines.filter(F.col("transaction_type").isin(*SALE_TYPES) & F.col("id").isNotNull()
                         & F.col("product_category").isNotNull())
    return sales.groupBy("id", F.col("product_category").alias("category"), F.col("transaction_ticket").alias("ticket")).agg(
        F.max("transaction_date").alias("day"))


def customer_events(events: DataFrame) -> DataFrame:
    """Web events of known customers, each once: id, category, action, day, arrived."""
    return events.filter("id is not null and category is not null").select(
        "event_id", "id", "category", F.lower(F.trim("action")).alias("action"), F.to_date("event_ts").alias("day"),
        F.to_date("arrival_ts").alias("arrived")).distinct()


def propensity_features(tickets: DataFrame, events: DataFrame, as_of: dt.date) -> DataFrame:
    """Every customer of the year before ``as_of`` with every category sold in it, and what was known by then.

    Web events that arrived later are left out, as they would have been missing on the day.
    """
    year, before = add_months(as_of, -12), F.lit(as_of).cast("date")
    known = tickets.filter(_since("day", year) & (F.col("day") < before))
    bought = known.groupBy(KEY).agg(
        *[F.count_if(_since("day", add_months(as_of, -m))).alias(f"tickets_{m}") for m in TICKET_MONTHS],
        F.count_if(F.col("day") < F.lit(add_months(year, 1)).cast("date")).alias("tickets_year_ago"),
        F.datediff(before, F.max("day")).alias("days_since"))
    bought = settle(bought, "propensity_bought")
    seen = events.filter(_since("day", as_of - dt.timedelta(days=max(EVENT_DAYS))) & (F.col("day") < before)
                         & (F.col("arrived") < before)).groupBy(KEY).agg(
        *[F.count_if((F.col("action") == a) & _since("day", as_of - dt.timedelta(days=d))).alias(f"{a}_{d}")
          for a in ACTIONS for d in EVENT_DAYS])
    customers = bought.groupBy("id").agg(
        *[F.sum(f"tickets_{m}").alias(f"all_tickets_{m}") for m in TICKET_MONTHS],
        F.count("*").alias("categories"), F.min("days_since").alias("all_days_since"))
    popular = settle(bought.groupBy("category").agg(
        F.count_if(F.col("tickets_1") > 0).alias("buyers"), F.sum("tickets_year_ago").alias("month"),
        F.sum("tickets_12").alias("year")), "propensity_categories")
    # Categories are a short list of names; each customer's row is repeated for every one.
    categories = popular.orderBy("category").collect()
    # The coming month's trade a year ago, against that year's average month.
    season = 12 * sum(r.month for r in categories) / max(1, sum(r.year for r in categories))
    names = F.array(*[F.lit(r.category) for r in categories]).cast("array<string>")
    every = customers.withColumn("category", F.explode(names)).withColumn("season", F.lit(season))
    out = every.join(popular.select("category", "buyers"), "category").join(bought, KEY, "left").join(seen, KEY, "left")
    return out.fillna(365, ["days_since"]).fillna(0)


def _inputs(features: DataFrame) -> DataFrame:
    """Counts and days on a logarithmic scale, which suits a linear model."""
    return features.select(*KEY, *[F.log1p(F.col(c).cast("double")).alias(c)
                                   for c in features.columns if c not in (*KEY, "label")],
                           *[c for c in features.columns if c == "label"])


def fit_propensity(tickets: DataFrame, events: DataFrame, as_of: dt.date, months: int = 6) -> PipelineModel:
    """Learns from the ``months`` months before ``as_of``, each seen from its first day."""
    rows = None
    for back in range(months, 0, -1):
        start, end = add_months(as_of, -back), add_months(as_of, 1 - back)
        next_month = tickets.filter(_since("day", start) & (F.col("day") < F.lit(end).cast("date"))).select(
            *KEY, F.lit(1.0).alias("label")).distinct()
        part = propensity_features(tickets, events, start).join(next_month, KEY, "left").fillna(0.0, ["label"])
        # Stored month by month: in one union, each task would hold the joins of all months at once.
        part = settle(_inputs(part), "propensity_rows")
        rows = part if rows is None else rows.union(part)
    inputs = [c for c in rows.columns if c not in (*KEY, "label")]
    return Pipeline(stages=[VectorAssembler(inputCols=inputs, outputCol="features"),
                            LogisticRegression(regParam=1e-4, maxIter=200, tol=1e-9)]).fit(rows)


def score_propensity(features: DataFrame, model: PipelineModel) -> DataFrame:
    """The chance of a purchase per customer and category, and each customer's likeliest category."""
    chance = F.round(vector_to_array("probability")[1], 6)
    scores = model.transform(_inputs(features)).select(*KEY, chance.alias("probability"))
    best = scores.groupBy("id").agg(F.min(F.struct((-F.col("probability")).alias("less"), "category")).alias("best"))
    return scores.join(best, "id").select(*KEY, "probability", (
        F.col("category") == F.col("best.category")).cast("int").alias("top_category"))


def purchase_propensity(spark: SparkSession, root: str, as_of: dt.date = D(2026, 6, 1),
                        path: str | None = None) -> DataFrame:
    """Chances for the month from ``as_of``, by a model that is stored under that date and read back.

    Nothing from ``as_of`` on is looked at, neither for learning nor for scoring.
    """
    before = F.lit(as_of).cast("date")
    lines = read_table(spark, root, "retail_lines").filter(F.col("transaction_date") < before)
    events = read_table(spark, root, "browse_events").filter(F.col("event_ts") < before)
    tickets, events = settle(category_tickets(lines), "tickets"), settle(customer_events(events), "events")
    stored = f"{path or run_folder(spark, 'propensity_model')}/run_date={as_of}"
    fit_propensity(tickets, events, as_of).write().overwrite().save(stored)
    return score_propensity(propensity_features(tickets, events, as_of), PipelineModel.load(stored))
