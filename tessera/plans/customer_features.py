"""Customer features and segments: windows, recency, mix, favourites, tiers and demographics.

Windows are whole months before the run date ``as_of`` (the first day of the run
month): twelve months before 2026-07-01 are 2025-07-01 through 2026-06-30.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.scalars import band, upper_trim
from tessera.operators import aggregates as agg
from tessera.operators import features as feat
from tessera.operators import windows as win
from tessera.operators.clean import facet_filter
from tessera.operators.joins import enrich
from tessera.operators.features import MONEY, add_months
from tessera.operators.persons import AGE_BANDS, UNDEFINED, demographics, latest_profiles, whole_years
from tessera.operators.retail import sales_lines
from tessera.plans.retail_reports import RETAIL_COMPANIES, _between, dashboard_lines, nested_category_spend
from tessera.session import run_folder
from tessera.sources.sinks import latest_snapshot, read_partitioned, replace_partitions
from tessera.sources.tables import read_table

D = dt.date
RUN = D(2026, 7, 1)
PROFILE_DATE = D(2026, 6, 30)


def _window(as_of: dt.date, months: int) -> tuple[dt.date, dt.date]:
    return add_months(as_of, -months), as_of - dt.timedelta(days=1)


def _lines(spark: SparkSession, root: str, columns: list[str], as_of: dt.date | None = None,
           months: int = 12) -> DataFrame:
    lines = sales_lines(read_table(spark, root, "retail_lines"), ["id", *columns])
    lines = lines.filter(F.col("id").isNotNull())
    if as_of is not None:
        lines = lines.filter(_between("transaction_date", *_window(as_of, months)))
    return lines


def monthly_retail_features(spark: SparkSession, root: str, as_of: dt.date = RUN,
                            path: str | None = None) -> DataFrame:
    """Monthly feature snapshot per customer, company and window (1, 3, 6, 9, 12 months).

    The snapshot replaces its own month in a table partitioned by ``snapshot_month``.
    """
    lines = sales_lines(read_table(spark, root, "retail_lines"),
                        ["id", "itc_company_id", "transaction_ticket"])
    snap = feat.window_features(lines, as_of, [1, 3, 6, 9, 12], RETAIL_COMPANIES)
    target = path or run_folder(spark, "retail_features")
    replace_partitions(snap, target, ["snapshot_month"], big_partitions=True)
    return read_partitioned(spark, target, snap.schema).filter(
        F.col("snapshot_month") == F.lit(as_of).cast("date")).select(*snap.columns)


def customer_recency(spark: SparkSession, root: str, as_of: dt.date = RUN) -> DataFrame:
    """Last purchase per customer and company before the run month, and days since it."""
    lines = sales_lines(read_table(spark, root, "retail_lines"), ["id", "itc_company_id"])
    return feat.recency(lines, as_of).select("id", "itc_company_id", "last_purchase", "days_since")


def customer_spend_mix(spark: SparkSession, root: str, as_of: dt.date = RUN) -> DataFrame:
    """Twelve-month spend per customer split by channel and by essential products."""
    lines = _lines(spark, root, ["channel", "product_item_id"], as_of)
    lines = enrich(lines, read_table(spark, root, "product_feed"), ["product_item_id"], ["essential_flag"],
                   latest_by="snapshot_date").withColumn("channel", upper_trim("channel"))
    out = feat.spend_split(lines, ["id"], {
        "online_amount": F.col("channel") == "ONLINE",
        "store_amount": F.col("channel") == "PRESENCIAL",
        "essential_amount": F.coalesce(F.col("essential_flag"), F.lit(0)) == 1})
    parts = {c: F.coalesce(F.col(c), F.lit(0)).cast(MONEY) for c in
             ("online_amount", "store_amount", "essential_amount")}
    out = out.withColumns(parts).withColumn("amount", F.col("amount").cast(MONEY))
    return out.select("id", "amount", "online_amount", "store_amount", "essential_amount",
                      F.round(F.try_divide(F.col("online_amount").cast("double") * 100,
                                           F.when(F.col("amount") != 0, F.col("amount")).cast("double")), 2)
                      .alias("online_pct"),
                      F.round(F.try_divide(F.col("essential_amount").cast("double") * 100,
                                           F.when(F.col("amount") != 0, F.col("amount")).cast("double")), 2)
                      .alias("essential_pct"))


def top_categories_per_customer(spark: SparkSession, root: str, as_of: dt.date = RUN, n: int = 3) -> DataFrame:
    """Top ``n`` categories per customer by distinct tickets and by amount."""
    lines = _lines(spark, root, ["product_category", "transaction_ticket"], as_of)
    lines = lines.filter(F.col("product_category").isNotNull())
    per = lines.groupBy("id", F.col("product_category").alias("category")).agg(
        F.count_distinct("transaction_ticket").cast(MONEY).alias("frequency"),
        F.sum("amount").cast(MONEY).alias("amount"))
    long = per.select("id", "category", F.explode(F.array(
        F.struct(F.lit("frequency").alias("measure"), F.col("frequency").alias("value")),
        F.struct(F.lit("amount").alias("measure"), F.col("amount").alias("value")))).alias("m"))
    long = long.select("id", "category", "m.measure", "m.value")
    top = win.top_n_per_group(long, ["id", "measure"],
                              [F.col("value").desc_nulls_last(), F.col("category").asc()], n)
    return top.select("id", "measure", "position", "category", "value")


def consecutive_month_buyers(spark: SparkSession, root: str, as_of: dt.date = RUN, n: int = 3) -> DataFrame:
    """Customers who bought in each of the ``n`` months before the run month."""
    lines = sales_lines(read_table(spark, root, "retail_lines"), ["id"])
    months = [add_months(as_of, -i) for i in range(n, 0, -1)]
    return feat.consecutive_months(lines, months)


def favorite_store_and_day(spark: SparkSession, root: str, as_of: dt.date = RUN) -> DataFrame:
    """Favourite store (most tickets, then amount, then smallest id) and ISO weekday per customer.

    Lines are summed once to (customer, kind of place or day, value, ticket), so both
    favourites come from one pass over the lines.
    """
    lines = _lines(spark, root, ["place_id", "transaction_ticket"], as_of)
    choices = lines.select("id", "transaction_ticket", "amount", F.explode(F.array(
        F.struct(F.lit("store").alias("kind"), F.col("place_id").alias("value")),
        F.struct(F.lit("weekday").alias("kind"), (F.weekday("transaction_date") + 1).cast("string").alias("value")),
    )).alias("c")).select("id", "transaction_ticket", "amount", "c.*")
    tickets = choices.groupBy("id", "kind", "value", "transaction_ticket").agg(F.sum("amount").alias("amount"))
    per = tickets.groupBy("id", "kind", "value").agg(
        F.count(F.lit(1)).alias("tickets"), F.sum("amount").alias("amount"))
    # min over (-tickets, -amount, value): most tickets, then larger amount (stores only), then smallest value.
    store, amount = F.col("kind") == "store", F.coalesce(F.col("amount").cast("double"), F.lit(float("-inf")))
    order = F.struct((-F.col("tickets")).alias("t"), F.when(store, -amount).otherwise(F.lit(0.0)).alias("a"), "value")
    best = per.groupBy("id").agg(F.min(F.when(store & F.col("value").isNotNull(), order)).alias("s"),
                                 F.min(F.when(~store, order)).alias("d"))
    return best.select("id", F.col("s.value").alias("favorite_store"), (-F.col("s.t")).alias("store_tickets"),
                       F.col("d.value").cast("int").alias("favorite_weekday"))


def channel_segment(spark: SparkSession, root: str, as_of: dt.date = RUN) -> DataFrame:
    """Active customers as omnichannel, digital only or store only from twelve-month tickets."""
    lines = _lines(spark, root, ["channel", "transaction_ticket"], as_of).withColumn("channel", upper_trim("channel"))
    t = lines.groupBy("id").agg(
        F.count_distinct(F.when(F.col("channel") == "ONLINE", F.col("transaction_ticket"))).alias("digital_tickets"),
        F.count_distinct(F.when(F.col("channel") == "PRESENCIAL", F.col("transaction_ticket"))).alias("store_tickets"))
    return feat.channel_segment(t)


def value_tier_segmentation(spark: SparkSession, root: str, as_of: dt.date = RUN, cap: float = 10000.0) -> DataFrame:
    """VIP / TOP / REGULAR tiers of buying customers from capped means of twelve-month spend."""
    lines = _lines(spark, root, [], as_of)
    amounts = lines.groupBy("id").agg(F.sum("amount").alias("amount"))
    tiers = feat.value_tiers(amounts, cap)
    return tiers.select(F.lit(as_of).cast("date").alias("process_date"), "id",
                        F.col("amount").cast(MONEY).alias("amount"), "t1", "t2", "tier")


def value_tiers_by_month(spark: SparkSession, root: str, first: dt.date = D(2026, 1, 1),
                         last: dt.date = D(2026, 7, 1), cap: float = 10000.0,
                         path: str | None = None) -> DataFrame:
    """Tiers recomputed at each monthly snapshot with that snapshot's own thresholds.

    Lines are summed per customer and month once; each month's sum is then fanned
    out to the (at most twelve) snapshots whose window holds it.
    """
    snaps = []
    s = first
    while s <= last:
        snaps.append(s)
        s = add_months(s, 1)
    lines = sales_lines(read_table(spark, root, "retail_lines"), ["id"]).filter(
        F.col("id").isNotNull() & _between("transaction_date", add_months(first, -12), last - dt.timedelta(days=1)))
    monthly = lines.groupBy("id", "month").agg(F.sum("amount").alias("amount"))
    snap_arr = F.array(*[F.lit(x).cast("date") for x in snaps])
    owners = F.filter(snap_arr, lambda x: (F.col("month") < x) & (F.col("month") >= F.add_months(x, -12)))
    fanned = monthly.withColumn("process_date", F.explode(owners))
    amounts = fanned.groupBy("process_date", "id").agg(F.sum("amount").alias("amount"))
    tiers = feat.value_tiers(amounts, cap, by=["process_date"]).select(
        "process_date", "id", F.col("amount").cast(MONEY).alias("amount"), "t1", "t2", "tier")
    target = path or run_folder(spark, "value_tiers")
    replace_partitions(tiers, target, ["process_date"], big_partitions=True)
    return read_partitioned(spark, target, tiers.schema).select(*tiers.columns)


def purchase_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Previous and next ticket dates per customer ticket and days since the previous one."""
    lines = _lines(spark, root, ["transaction_ticket"])
    tickets = lines.select("id", "transaction_ticket", "transaction_date").distinct()
    out = win.neighbours(tickets, ["id"], "transaction_date", "transaction_ticket", "transaction_date",
                         "prev_date", "next_date")
    return out.withColumn("days_since_prev", F.datediff("transaction_date", "prev_date").cast("int"))


def share_of_wallet(spark: SparkSession, root: str, mccs=("5912", "5311", "5200"),
                    currency: str = "PEN") -> DataFrame:
    """Group stores' share of each customer's monthly category spend against card spend."""
    internal = (_lines(spark, root, []).groupBy("id", "month").agg(F.sum("amount").alias("internal")))
    cards = (read_table(spark, root, "card_spend")
             .filter(F.col("id").isNotNull() & (F.col("currency") == currency) & (F.col("amount") > 0)
                     & F.col("mcc").isin(*mccs))
             .select("txn_id", "id", "txn_ts", "amount").dropDuplicates(["txn_id"]))
    external = cards.groupBy("id", F.trunc(F.to_date("txn_ts"), "month").alias("month")).agg(
        F.sum("amount").alias("external"))
    j = internal.join(external, ["id", "month"], "inner")
    tot = F.col("internal") + F.col("external")
    return j.select("id", "month", F.col("internal").cast(MONEY).alias("internal"),
                    F.col("external").cast(MONEY).alias("external"),
                    F.try_divide(F.col("internal").cast("double"), F.when(tot != 0, tot).cast("double"))
                    .alias("share"))


def customer_feature_snapshots(spark: SparkSession, root: str, current: dt.date = RUN,
                               prior: dt.date = D(2025, 7, 1)) -> DataFrame:
    """The same twelve-month features at two snapshot dates for every known person."""
    base = read_table(spark, root, "person_profile").select("id").filter(F.col("id").isNotNull()).distinct()
    windows = {"current": _window(current, 12), "prior": _window(prior, 12)}
    inside = {name: _between("transaction_date", *window) for name, window in windows.items()}
    lines = _lines(spark, root, ["transaction_ticket"]).filter(inside["current"] | inside["prior"])
    tickets = lines.groupBy("id", "transaction_ticket").agg(*[
        F.struct(F.count_if(cond).alias("lines"), F.sum(F.when(cond, F.col("amount"))).alias("amount")).alias(name)
        for name, cond in inside.items()])
    snapshots = tickets.groupBy("id").agg(*[measure for name in windows for measure in (
        F.sum(f"{name}.amount").cast(MONEY).alias(f"amount_{name}"),
        F.nullif(F.count_if(F.col(f"{name}.lines") > 0), F.lit(0)).alias(f"tickets_{name}"))])
    out = base.join(snapshots, "id", "left")
    return out.select("id", "amount_current", "tickets_current", "amount_prior", "tickets_prior",
                      (F.col("amount_current") - F.col("amount_prior")).cast(MONEY).alias("amount_change"))


def person_demographics(spark: SparkSession, root: str, on: dt.date = PROFILE_DATE) -> DataFrame:
    """Newest profile per person with age band, standard gender and district, contact flags."""
    return demographics(read_table(spark, root, "person_profile"), on)


def dashboard_age_distribution(spark: SparkSession, root: str, year: int = 2025,
                               min_share: float = 0.01) -> DataFrame:
    """Buyers of the year per age band with shares; bands under 1% merge into OTROS."""
    buyers = dashboard_lines(spark, root, year).select("id").distinct()
    people = person_demographics(spark, root).select("id", "age_band")
    j = buyers.join(people, "id", "left").withColumn("age_band", F.coalesce("age_band", F.lit(UNDEFINED)))
    per = j.groupBy("age_band").agg(F.count(F.lit(1)).alias("customers"))
    return win.collapse_tail(per, "age_band", "customers", [], min_share).select(
        "age_band", F.col("customers").cast("bigint").alias("customers"), "share")


def dashboard_category_spend(spark: SparkSession, root: str, age_band=("26-35", "36-45"),
                             gender_std="ALL", district_std=None) -> DataFrame:
    """Spend per buyer by category from the nested spend, under the dashboard's person filters."""
    nested = nested_category_spend(spark, root)
    elements = agg.unnest_detail(nested, "categories", ["id"])
    people = person_demographics(spark, root).select("id", "age_band", "gender_std", "district_std")
    j = elements.join(people, "id", "left").fillna(UNDEFINED, ["age_band", "gender_std", "district_std"])
    j = facet_filter(j, {"age_band": age_band, "gender_std": gender_std, "district_std": district_std})
    out = j.groupBy("category").agg(F.sum("amount").alias("amount"), F.count_distinct("id").alias("buyers"))
    return out.select("category", F.col("amount").cast(MONEY).alias("amount"), "buyers",
                      F.try_divide(F.col("amount").cast("double"), F.col("buyers").cast("double"))
                      .alias("spend_per_buyer"))


# Output prefix of each web action that shows an intent to buy.
INTENT_ACTIONS = {"view": "view", "cart": "add_to_cart", "purchase": "purchase"}


def browse_intent_flags(spark: SparkSession, root: str, as_of: dt.datetime = dt.datetime(2026, 7, 1)) -> DataFrame:
    """View, cart and purchase flags per customer and category over the last 7 and 30 days."""
    windows = {f"{days}d": as_of - dt.timedelta(days=days) for days in (7, 30)}
    return feat.intent_flags(read_table(spark, root, "browse_events"), as_of, INTENT_ACTIONS, windows)


def intent_flags_by_week(spark: SparkSession, root: str, as_of: dt.datetime = dt.datetime(2026, 7, 1)) -> DataFrame:
    """The same flags over the last one, two and three weeks and one and two calendar months."""
    windows = {f"{weeks}w": as_of - dt.timedelta(weeks=weeks) for weeks in (1, 2, 3)}
    windows |= {f"{months}m": dt.datetime.combine(add_months(as_of.date(), -months), dt.time()) for months in (1, 2)}
    flags = feat.intent_flags(read_table(spark, root, "browse_events"), as_of, INTENT_ACTIONS, windows)
    return flags.select("id", "category", *[f"{action}_{w}" for action in INTENT_ACTIONS for w in windows], "any_intent")


SCORE_ATTRIBUTES = ("propensity_score", "churn_score")
TEXT_ATTRIBUTES = ("income_band", "preferred_store", "segment_rfm", "next_best_offer", "model_version")


def attribute_pivot(spark: SparkSession, root: str) -> DataFrame:
    """Newest active model attributes as one typed column per attribute."""
    eav = read_table(spark, root, "customer_attributes")
    newest = latest_snapshot(eav, "run_date").filter(F.col("is_active"))
    wide = agg.pivot_attributes(newest, [*SCORE_ATTRIBUTES, *TEXT_ATTRIBUTES])
    run = newest.groupBy("id").agg(F.max("run_date").alias("run_date"))
    wide = wide.join(run, "id")

    def score(c: str):
        t = F.trim(F.col(c))
        return F.when(t.rlike(r"^-?[0-9]+\.[0-9]+$"), t.try_cast("double"))

    return wide.select("id", "run_date", *[score(c).alias(c) for c in SCORE_ATTRIBUTES],
                       *[F.when(F.col(c) != "", F.col(c)).alias(c) for c in TEXT_ATTRIBUTES])


# Birth cohorts by year of birth (inclusive ranges), the usual generation bands.
BIRTH_COHORTS = [(1946, 1964, "BABY BOOMERS"), (1965, 1980, "GENERACION X"), (1981, 1996, "MILLENNIALS"),
                 (1997, 2012, "GENERACION Z")]


def birth_cohort_bands(spark: SparkSession, root: str, on: dt.date = PROFILE_DATE,
                       cohorts=BIRTH_COHORTS) -> DataFrame:
    """People per birth cohort and age band from the newest profiles, with each cell's share.

    Cohort edges are a parameter; unknown birth dates (NULL or the 1900-01-01
    placeholder) and years outside every cohort are 'NO DEFINIDO'.
    """
    people = latest_profiles(read_table(spark, root, "person_profile"))
    birth = F.when(F.col("birth_date") > F.lit("1900-01-01").cast("date"), F.col("birth_date"))
    age = whole_years(birth, on)
    cells = people.select(band(F.year(birth), cohorts, UNDEFINED).alias("cohort"),
                          band(age, AGE_BANDS, UNDEFINED).alias("age_band"))
    per = cells.groupBy("cohort", "age_band").agg(F.count(F.lit(1)).alias("people"))
    return win.share_of_total(per, "people", [], "share")
