"""Sales reports over retail item lines: monthly sales, comparisons, rankings, rollups, sketches.

Every job takes ``(spark, root)``, reads the ``retail_lines`` table (and others
where named) from ``root`` and returns a DataFrame. Run parameters (dates, caps,
filters) are keyword arguments with the defaults the reporting calendar uses.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.functions.scalars import month_start, upper_trim
from tessera.operators import aggregates as agg
from tessera.operators import features as feat
from tessera.operators import windows as win
from tessera.operators.clean import facet_filter
from tessera.operators.joins import enrich
from tessera.operators.features import MONEY, add_months
from tessera.operators.retail import net_tickets as net_tickets_op
from tessera.operators.retail import sales_lines, with_channel
from tessera.sources.tables import read_table

D = dt.date
RETAIL_COMPANIES = ("031", "047", "062")


def _sales(spark: SparkSession, root: str, columns: list[str]) -> DataFrame:
    return sales_lines(read_table(spark, root, "retail_lines"), columns)


def newest_month(lines: DataFrame) -> dt.date:
    """First day of the month of the newest sale date (one scalar back to the driver)."""
    newest = lines.agg(F.max("transaction_date")).first()[0]
    if newest is None:
        raise ValueError("no sale lines")
    return newest.replace(day=1)


def _between(col: str, start: dt.date, end: dt.date):
    return F.col(col).between(F.lit(start).cast("date"), F.lit(end).cast("date"))


def _month_end(month: dt.date) -> dt.date:
    return add_months(month, 1) - dt.timedelta(days=1)


def company_months(lines: DataFrame) -> DataFrame:
    """Raw item lines to sales per company and month: amount, tickets, customers, averages and channel split."""
    lines = with_channel(sales_lines(lines, ["id", "itc_company_id", "transaction_ticket", "channel"]))
    out = agg.sales_summary(lines, ["itc_company_id", "month"],
                            online=F.col("channel") == "ONLINE", store=F.col("channel") == "PRESENCIAL")
    return out.select(
        "itc_company_id", "month", F.col("amount").cast(MONEY).alias("amount"), "tickets", "customers",
        "avg_ticket", "spend_per_customer",
        F.coalesce("online_amount", F.lit(0)).cast(MONEY).alias("online_amount"),
        F.coalesce("store_amount", F.lit(0)).cast(MONEY).alias("store_amount"),
        share_pct("online_amount", "amount").alias("online_pct"))


def monthly_company_sales(spark: SparkSession, root: str) -> DataFrame:
    """Monthly sales per company with tickets, customers, ratio-of-sums averages and channel split."""
    return company_months(read_table(spark, root, "retail_lines"))


def share_pct(part: str, whole: str):
    """``100 * part / whole`` rounded to 2 places (a missing part counts 0); NULL when ``whole`` is 0."""
    w = F.col(whole).cast("double")
    return F.round(F.try_divide(F.coalesce(F.col(part), F.lit(0)).cast("double") * 100.0, F.when(w != 0, w)), 2)


def net_tickets(spark: SparkSession, root: str) -> DataFrame:
    """Tickets without returns or voids: lines, quantity, gross, discount, net, unreadable amounts."""
    return net_tickets_op(read_table(spark, root, "retail_lines"))


def sales_period_compare(spark: SparkSession, root: str, anchor: dt.date | None = None) -> DataFrame:
    """Newest month per company and category against the month before and a year before."""
    lines = _sales(spark, root, ["itc_company_id", "product_category"])
    a = anchor or newest_month(lines)
    prev_m, prev_y = add_months(a, -1), add_months(a, -12)
    out = feat.month_sums(lines, ["itc_company_id", "product_category"],
                          {"current": (a, a), "prev_month": (prev_m, prev_m), "prev_year": (prev_y, prev_y)})
    return out.select(
        "itc_company_id", "product_category", "current", "prev_month", "prev_year",
        (F.col("current") - F.col("prev_month")).cast(MONEY).alias("diff_mom"),
        (F.col("current") - F.col("prev_year")).cast(MONEY).alias("diff_yoy"),
        feat.pct_change("current", "prev_month").alias("pct_mom"),
        feat.pct_change("current", "prev_year").alias("pct_yoy"))


def trailing_totals(spark: SparkSession, root: str, anchor: dt.date | None = None) -> DataFrame:
    """Last 3 months, last 12 months and year to date per company, plus 12-month customers."""
    lines = _sales(spark, root, ["id", "itc_company_id"])
    a = anchor or newest_month(lines)
    m3, m12, jan = add_months(a, -2), add_months(a, -11), D(a.year, 1, 1)
    in12 = F.col("month").between(F.lit(m12).cast("date"), F.lit(a).cast("date"))
    out = lines.groupBy("itc_company_id").agg(
        F.sum(F.when(F.col("month").between(F.lit(m3).cast("date"), F.lit(a).cast("date")), F.col("amount"))).alias("l3"),
        F.sum(F.when(in12, F.col("amount"))).alias("l12"),
        F.sum(F.when(F.col("month").between(F.lit(jan).cast("date"), F.lit(a).cast("date")), F.col("amount"))).alias("ytd"),
        F.count_distinct(F.when(in12, F.col("id"))).alias("customers_12m"))
    return out.select(
        "itc_company_id", F.lit(a).cast("date").alias("anchor_month"),
        F.coalesce("l3", F.lit(0)).cast(MONEY).alias("last_3m"),
        F.coalesce("l12", F.lit(0)).cast(MONEY).alias("last_12m"),
        F.coalesce("ytd", F.lit(0)).cast(MONEY).alias("ytd"), "customers_12m")


def ytd_compare(spark: SparkSession, root: str, anchor: dt.date = D(2026, 6, 1)) -> DataFrame:
    """Year to date per company and category against the same months of the year before."""
    lines = _sales(spark, root, ["itc_company_id", "product_category"])
    cur = (D(anchor.year, 1, 1), anchor)
    prior = (D(anchor.year - 1, 1, 1), add_months(anchor, -12))
    out = feat.month_sums(lines, ["itc_company_id", "product_category"], {"current": cur, "prior": prior})
    return out.select("itc_company_id", "product_category", "current", "prior",
                      (F.col("current") - F.col("prior")).cast(MONEY).alias("diff"),
                      feat.pct_change("current", "prior").alias("pct"))


def _company_months(lines: DataFrame) -> DataFrame:
    return lines.groupBy("itc_company_id", "month").agg(F.sum("amount").alias("amount"))


def adaptive_yoy(spark: SparkSession, root: str, anchor: dt.date | None = None) -> DataFrame:
    """Year-over-year change over the last N months, N = min(12, months of history - 12)."""
    lines = _sales(spark, root, ["itc_company_id"])
    a = anchor or newest_month(lines)
    monthly = _company_months(lines)
    a_lit = F.lit(a).cast("date")
    first = monthly.groupBy("itc_company_id").agg(F.min("month").alias("first_month"))
    hist = (F.months_between(a_lit, F.col("first_month")).cast("int") + 1)
    first = first.withColumn("months_history", hist.cast("int")).withColumn(
        "n_months", F.least(F.lit(12), F.col("months_history") - 12).cast("int"))
    j = monthly.join(first, "itc_company_id")
    age = F.months_between(a_lit, F.col("month")).cast("int")
    recent = F.when((age >= 0) & (age < F.col("n_months")), F.col("amount"))
    prior = F.when((age >= 12) & (age < F.col("n_months") + 12), F.col("amount"))
    out = j.groupBy("itc_company_id", "months_history", "n_months").agg(
        F.coalesce(F.sum(recent), F.lit(0)).alias("recent"), F.coalesce(F.sum(prior), F.lit(0)).alias("prior"))
    ok = F.col("n_months") > 0
    return out.select(
        "itc_company_id", "months_history", "n_months",
        F.when(ok, F.col("recent")).cast(MONEY).alias("recent"),
        F.when(ok, F.col("prior")).cast(MONEY).alias("prior"),
        F.when(ok, feat.pct_change("recent", "prior")).alias("pct"))


def sales_trend_summary(spark: SparkSession, root: str) -> DataFrame:
    """Total, first-to-last change, best and worst month and direction per company."""
    monthly = _company_months(_sales(spark, root, ["itc_company_id"]))
    return feat.trend_summary(monthly, ["itc_company_id"])


def _store_sales(spark: SparkSession, root: str, start: dt.date, end: dt.date) -> DataFrame:
    lines = _sales(spark, root, ["itc_company_id", "place_id", "transaction_ticket"])
    lines = lines.filter(F.col("place_id").isNotNull() & _between("transaction_date", start, end))
    return lines.groupBy("itc_company_id", "place_id").agg(
        F.sum("amount").cast(MONEY).alias("amount"),
        F.count_distinct("transaction_ticket").alias("tickets"))


def store_rank_within_company(spark: SparkSession, root: str, start: dt.date = D(2026, 1, 1),
                              end: dt.date = D(2026, 6, 30)) -> DataFrame:
    """Stores ranked by sales within their company: rank, dense rank and row number."""
    stores = _store_sales(spark, root, start, end).drop("tickets")
    return win.rank_within(stores, ["itc_company_id"], [F.col("amount").desc_nulls_last()],
                           [F.col("place_id").asc()])


def top_stores(spark: SparkSession, root: str, k: int = 10, start: dt.date = D(2026, 1, 1),
               end: dt.date = D(2026, 6, 30)) -> DataFrame:
    """The ``k`` physical stores with the highest sales in the period."""
    stores = _store_sales(spark, root, start, end)
    order = [F.col("amount").desc_nulls_last(), F.col("tickets").desc(),
             F.col("itc_company_id").asc(), F.col("place_id").asc()]
    return win.top_k(stores, order, k).select("position", "itc_company_id", "place_id", "amount", "tickets")


def running_monthly_sales(spark: SparkSession, root: str) -> DataFrame:
    """Monthly sales per company with running total and three-month moving average."""
    monthly = _company_months(_sales(spark, root, ["itc_company_id"]))
    out = win.running_metrics(monthly, ["itc_company_id"], "month", "amount", 3)
    return out.select("itc_company_id", "month", F.col("amount").cast(MONEY).alias("amount"),
                      F.col("running_total").cast(MONEY).alias("running_total"), "moving_avg_3")


def sales_rollup_report(spark: SparkSession, root: str, year: int = 2025) -> DataFrame:
    """Sales by company and category with company subtotals and a grand total labelled TOTAL."""
    lines = _sales(spark, root, ["id", "itc_company_id", "product_category", "transaction_ticket"])
    lines = lines.filter(_between("transaction_date", D(year, 1, 1), D(year, 12, 31)))
    return agg.rollup_report(lines, ["itc_company_id", "product_category"],
                             distinct={"tickets": "transaction_ticket", "customers": "id"})


def category_hierarchy_report(spark: SparkSession, root: str, year: int = 2026) -> DataFrame:
    """Spend per distinct buyer for every label of hierarchy levels 1 to 3 on its own."""
    lines = _sales(spark, root, ["id", "product_item_id"])
    lines = lines.filter(F.col("id").isNotNull() & _between("transaction_date", D(year, 1, 1), D(year, 12, 31)))
    levels = ["jq1_value", "jq2_value", "jq3_value"]
    joined = enrich(lines, read_table(spark, root, "product_feed"), ["product_item_id"], levels,
                    latest_by="snapshot_date", how="inner")
    return agg.hierarchy_report(joined, levels)


CUBE_DIMS = ["itc_company_id", "month", "product_category"]


def sales_cube(spark: SparkSession, root: str) -> DataFrame:
    """Cube cells with exact sums and HLL sketches of customers and tickets."""
    lines = _sales(spark, root, ["id", "itc_company_id", "product_category", "transaction_ticket"])
    return agg.build_sketch_cube(lines, CUBE_DIMS, {"customer_sketch": "id", "ticket_sketch": "transaction_ticket"})


def sales_sketch_cube(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """Store the sales cube partitioned by month and return it with the sketch estimates."""
    from tessera.session import run_folder
    from tessera.sources.sinks import read_partitioned, write_table

    cube = sales_cube(spark, root)
    target = path or run_folder(spark, "sales_cube")
    write_table(cube, target, partition_by=["month"])
    stored = read_partitioned(spark, target, cube.schema)
    return stored.select(*CUBE_DIMS, "amount", "lines", "customer_sketch", "ticket_sketch",
                         agg.estimate("customer_sketch").alias("customers_est"),
                         agg.estimate("ticket_sketch").alias("tickets_est"))


def distinct_customers_by_period(spark: SparkSession, root: str, anchor: dt.date | None = None) -> DataFrame:
    """Distinct customers and tickets per company for month, quarter, trailing 12 months and YTD."""
    cube = sales_cube(spark, root)
    a = anchor or newest_month(_sales(spark, root, []))
    q_start = D(a.year, 3 * ((a.month - 1) // 3) + 1, 1)
    m = F.col("month")

    def rng(start: dt.date):
        return m.between(F.lit(start).cast("date"), F.lit(a).cast("date"))

    periods = {"month": rng(a), "quarter": rng(q_start), "trailing_12": rng(add_months(a, -11)),
               "ytd": rng(D(a.year, 1, 1))}
    merged = agg.merge_sketches(cube, ["itc_company_id"], periods, ["customer_sketch", "ticket_sketch"])
    return merged.select("itc_company_id", "period", "amount",
                         agg.estimate("customer_sketch").alias("customers"),
                         agg.estimate("ticket_sketch").alias("tickets"))


def multi_company_customers(spark: SparkSession, root: str) -> DataFrame:
    """Per customer, the sorted set of retail companies bought from, joined and counted."""
    lines = _sales(spark, root, ["id", "itc_company_id"]).filter(F.col("id").isNotNull())
    out = agg.combinations(lines, "id", "itc_company_id")
    return out.select("id", F.col("members").alias("companies"), F.col("label").alias("company_list"),
                      F.col("n_members").alias("n_companies"))


def company_overlap_report(spark: SparkSession, root: str, start: dt.date = D(2025, 7, 1),
                           end: dt.date = D(2026, 6, 30)) -> DataFrame:
    """Customers per combination of companies and per number of companies (1, 2, 3+)."""
    lines = _sales(spark, root, ["id", "itc_company_id"])
    lines = lines.filter(F.col("id").isNotNull() & _between("transaction_date", start, end))
    return agg.overlap_report(agg.combinations(lines, "id", "itc_company_id"))


def category_share_with_tail(spark: SparkSession, root: str, year: int = 2026,
                             min_share: float = 0.01) -> DataFrame:
    """Each category's share of its company's sales; categories under 1% merge into OTROS."""
    lines = _sales(spark, root, ["itc_company_id", "product_category"])
    lines = lines.filter(_between("transaction_date", D(year, 1, 1), D(year, 12, 31)))
    per = (lines.withColumn("category", F.coalesce("product_category", F.lit("SIN CATEGORIA")))
           .groupBy("itc_company_id", "category").agg(F.sum("amount").alias("amount")))
    merged = win.collapse_tail(per, "category", "amount", ["itc_company_id"], min_share)
    ranked = win.top_n_per_group(merged, ["itc_company_id"],
                                 [F.col("amount").desc_nulls_last(), F.col("category").asc()], 10**9, "rank")
    return ranked.select("itc_company_id", "category", F.col("amount").cast(MONEY).alias("amount"),
                         "share", "rank")


def dashboard_lines(spark: SparkSession, root: str, year: int = 2025) -> DataFrame:
    lines = _sales(spark, root, ["id", "itc_company_id", "channel", "product_category", "place_id",
                                 "transaction_ticket", "product_item_dsct_amount"])
    return lines.filter(F.col("id").isNotNull() & _between("transaction_date", D(year, 1, 1), D(year, 12, 31)))


def dashboard_kpis(spark: SparkSession, root: str, company=("031", "047"), channel="ALL",
                   category=None, store=()) -> DataFrame:
    """Headline figures under the dashboard's multi-select filters."""
    lines = facet_filter(dashboard_lines(spark, root), {
        "itc_company_id": company, "channel": channel, "product_category": category, "place_id": store})
    online = upper_trim("channel") == "ONLINE"
    disc = F.col("product_item_dsct_amount") > 0
    out = lines.agg(
        F.count_distinct("id").alias("customers"),
        F.count_distinct("transaction_ticket").alias("tickets"),
        F.sum("amount").cast(MONEY).alias("amount"),
        F.count_distinct(F.when(online, F.col("id"))).alias("online_customers"),
        F.count_distinct(F.when(disc, F.col("id"))).alias("discount_customers"))
    return out.select("customers", "tickets", "amount", "online_customers",
                      share_pct("online_customers", "customers").alias("online_pct"),
                      "discount_customers", share_pct("discount_customers", "customers").alias("discount_pct"))


def history_months(first: dt.date = D(2025, 6, 1), count: int = 13) -> list[dt.date]:
    return [add_months(first, i) for i in range(count)]


def purchase_history_pivot(spark: SparkSession, root: str, first: dt.date = D(2025, 6, 1),
                           count: int = 13) -> DataFrame:
    """Thirteen months of 0/1 flags per customer: bought (b_) and bought online (o_)."""
    months = history_months(first, count)
    lines = with_channel(_sales(spark, root, ["id", "channel"]))
    lines = lines.filter(F.col("id").isNotNull()
                         & _between("transaction_date", months[0], _month_end(months[-1])))
    flags = {}
    for m in months:
        flags[f"b_{m:%Y%m}"] = F.col("month") == F.lit(m).cast("date")
    for m in months:
        flags[f"o_{m:%Y%m}"] = (F.col("month") == F.lit(m).cast("date")) & (F.col("channel") == "ONLINE")
    return agg.pivot_flags(lines, "id", flags)


def history_series(spark: SparkSession, root: str) -> DataFrame:
    """The wide monthly flags as a long (ord, month, series, value) series for charting."""
    wide = purchase_history_pivot(spark, root)
    cols = [c for c in wide.columns if c != "id"]
    long = agg.unpivot_sums(wide, cols, "column", "value")
    month = F.to_date(F.substring("column", 3, 6), "yyyyMM")
    series = F.when(F.col("column").startswith("b_"), "bought").otherwise("online")
    first = F.lit(min(history_months())).cast("date")
    ordn = (F.months_between(month, first).cast("int") + 1).cast("int")
    return long.select(ordn.alias("ord"), month.alias("month"), series.alias("series"), "value")


def nested_category_spend(spark: SparkSession, root: str, start: dt.date = D(2025, 7, 1),
                          end: dt.date = D(2026, 6, 30)) -> DataFrame:
    """One sorted array of (category, amount, tickets) per customer, and the customer's total."""
    lines = _sales(spark, root, ["id", "product_category", "transaction_ticket"])
    lines = (lines.filter(F.col("id").isNotNull() & _between("transaction_date", start, end))
             .withColumn("category", F.coalesce("product_category", F.lit("SIN CATEGORIA"))))
    per = lines.groupBy("id", "category").agg(
        F.sum("amount").alias("amount"), F.count_distinct("transaction_ticket").alias("tickets"))
    element = [F.col("category"), F.col("amount").cast(MONEY).alias("amount"), F.col("tickets")]
    nested = per.groupBy("id").agg(
        F.sort_array(F.collect_list(F.struct(*element))).alias("categories"),
        F.sum("amount").cast(MONEY).alias("total"))
    return nested


def sample_partitions(spark: SparkSession, root: str, n: int = 3, seed: int = 7) -> DataFrame:
    """``n`` repeatable pseudo-random sale days per month (seeded hash order within the month)."""
    days = read_table(spark, root, "retail_lines").select("transaction_date").distinct()
    days = days.withColumn("month", month_start("transaction_date"))
    picked = win.top_n_per_group(days, ["month"],
                                 [F.xxhash64(F.col("transaction_date"), F.lit(seed)), F.col("transaction_date")],
                                 n, "__pos")
    return picked.select("month", F.col("transaction_date").alias("sample_date"))


def category_acquisition(spark: SparkSession, root: str, first: dt.date = D(2025, 7, 1),
                         last: dt.date = D(2026, 6, 1)) -> DataFrame:
    """Each category's monthly buyers and their spend: new, back after 3 to 12 months, or other.

    ``NUEVO`` never bought the category before, ``REENGANCHE`` last bought it 4 to 12
    calendar months earlier, everybody else is ``OTRO``.
    """
    lines = sales_lines(read_table(spark, root, "retail_lines").filter(
        F.col("id").isNotNull() & F.col("product_category").isNotNull()
        & (F.col("transaction_date") < F.lit(add_months(last, 1)).cast("date"))), ["id", "product_category"])
    # One row per month of a customer in a category, so the window stays short however much one id buys.
    months = lines.groupBy("id", F.col("product_category").alias("category"), "month").agg(
        F.coalesce(F.sum("amount"), F.lit(0)).alias("amount"))
    before = F.lag("month").over(Window.partitionBy("id", "category").orderBy("month"))
    away = F.months_between("month", F.col("before"))
    segment = F.when(F.col("before").isNull(), "NUEVO").when(away.between(4, 12), "REENGANCHE").otherwise("OTRO")
    return months.withColumn("before", before).filter(_between("month", first, last)).groupBy(
        "month", "category", segment.alias("segment")).agg(
        F.count("*").alias("customers"), F.sum("amount").cast(MONEY).alias("amount"))
