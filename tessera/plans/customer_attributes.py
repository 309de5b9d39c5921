"""Monthly customer attributes: shopping habits, channel history, cards and web activity, and their monthly run.

Snapshots are stored in tables partitioned by ``snapshot_month``; a run replaces only its own month.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.scalars import upper_trim
from tessera.operators.aggregates import TOTAL, conditional_rates
from tessera.operators.features import MONEY, add_months, window_features
from tessera.operators.quality import RunFailed
from tessera.operators.retail import SALE_TYPES, sales_lines
from tessera.plans.retail_reports import RETAIL_COMPANIES
from tessera.session import run_folder
from tessera.sources.sinks import read_partitioned, replace_partitions, settle
from tessera.sources.tables import read_table

D = dt.date
RUN = D(2026, 7, 1)
WINDOWS = [1, 3, 6, 9, 12]
# Parts of the day by their first and last second; the night runs over midnight.
DAY_PARTS = [("mañana", "06:00:00", "11:59:59"), ("tarde", "12:00:00", "17:59:59")]
NIGHT = "noche"
VALID_TIME = "^([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]$"


def _day(day: dt.date) -> Column:
    return F.lit(day).cast("date")


def _per_window(df: DataFrame, keys: Sequence[str], measures: Sequence[str], windows: Sequence[int]) -> DataFrame:
    """Columns ``<measure>_<window>`` as one row per window."""
    rows = F.array(*[F.struct(F.lit(n).alias("window_months"), *[F.col(f"{m}_{n}").alias(m) for m in measures])
                     for n in windows])
    return df.select(*keys, F.inline(rows))


def favorite_day_part(spark: SparkSession, root: str, as_of: dt.date = RUN,
                      windows: Sequence[int] = WINDOWS) -> DataFrame:
    """Part of the day with most tickets and with most spend, per customer and trailing window.

    All windows end together, so a ticket lies in a window when its latest line does.
    """
    hour = F.col("transaction_hour")
    part = F.lit(NIGHT)
    for name, first, last in DAY_PARTS:
        part = F.when(hour.between(first, last), name).otherwise(part)
    lines = sales_lines(read_table(spark, root, "retail_lines"), ["id", "transaction_ticket", "transaction_hour"])
    lines = lines.filter(F.col("id").isNotNull() & hour.rlike(VALID_TIME) & (F.col("transaction_date") < _day(as_of))
                         & (F.col("transaction_date") >= _day(add_months(as_of, -max(windows)))))
    since = {n: _day(add_months(as_of, -n)) for n in windows}
    tickets = lines.groupBy("id", part.alias("part"), "transaction_ticket").agg(
        F.max("transaction_date").alias("latest"),
        *[F.sum(F.when(F.col("transaction_date") >= start, F.col("amount"))).alias(f"amount_{n}")
          for n, start in since.items()])
    parts = tickets.groupBy("id", "part").agg(*[measure for n, start in since.items() for measure in (
        F.count_if(F.col("latest") >= start).alias(f"tickets_{n}"),
        F.coalesce(F.sum(f"amount_{n}"), F.lit(0)).alias(f"amount_{n}"))])
    long = _per_window(parts, ["id", "part"], ["tickets", "amount"], windows).filter("tickets > 0")
    names = F.array(*[F.lit(name) for name, _, _ in DAY_PARTS], F.lit(NIGHT))
    earlier = (-F.array_position(names, F.col("part"))).alias("earlier")
    best = long.groupBy("id", "window_months").agg(F.max(F.struct("tickets", "amount", earlier, "part")).alias("t"),
                                                   F.max(F.struct("amount", "tickets", earlier, "part")).alias("a"))
    return best.select("id", "window_months", F.col("t.part").alias("part_by_tickets"),
                       F.col("t.tickets").alias("top_tickets"), F.col("a.part").alias("part_by_amount"),
                       F.col("a.amount").cast(MONEY).alias("top_amount"))


def channel_segment_history(spark: SparkSession, root: str, last: dt.date = D(2026, 6, 1),
                            months: int = 13) -> DataFrame:
    """Active, omnichannel, digital-only and store-only flags over the trailing year, at each of the last months."""
    lines = sales_lines(read_table(spark, root, "retail_lines"), ["id", "channel"]).filter(F.col("id").isNotNull())
    return segment_history(lines, last, months)


def segment_history(lines: DataFrame, last: dt.date, months: int = 13) -> DataFrame:
    """One row per customer with a 0/1 column per flag and month, from sale lines with a month, channel and amount."""
    snapshots = [add_months(last, i - months + 1) for i in range(months)]
    lines = lines.filter(F.col("month").between(_day(add_months(snapshots[0], -11)), _day(last)))
    channel = upper_trim("channel")
    monthly = lines.groupBy("id", "month").agg(
        F.sum("amount").alias("amount"), F.max(channel == "ONLINE").alias("digital"),
        F.max(channel == "PRESENCIAL").alias("store"))

    def year(measure: str, month: dt.date) -> Column:
        return F.when(F.col("month").between(_day(add_months(month, -11)), _day(month)), F.col(measure))

    yearly = monthly.groupBy("id").agg(*[F.struct(
        F.coalesce(F.sum(year("amount", m)) > 0, F.lit(False)).alias("active"),
        F.coalesce(F.max(year("digital", m)), F.lit(False)).alias("digital"),
        F.coalesce(F.max(year("store", m)), F.lit(False)).alias("store")).alias(f"y{m:%Y%m}") for m in snapshots])
    flags = {"total": "{y}.active", "omni": "{y}.active and {y}.digital and {y}.store",
             "digi": "{y}.active and {y}.digital and not {y}.store",
             "pres": "{y}.active and {y}.store and not {y}.digital"}
    return yearly.select("id", *[F.expr(rule.format(y=f"y{m:%Y%m}")).cast("int").alias(f"{name}_{m:%Y%m}")
                                 for name, rule in flags.items() for m in snapshots])


def penetration_rates(spark: SparkSession, root: str, first: dt.date = D(2026, 1, 1),
                      last: dt.date = D(2026, 6, 30)) -> DataFrame:
    """Share of customers who buy online, buy at a discount or hold a credit card, per company and category.

    Lines are reduced to one row per customer and category before anything is joined or
    counted, so a customer counts once per row of the report and a busy one costs no more.
    """
    lines = sales_lines(read_table(spark, root, "retail_lines"),
                        ["id", "itc_company_id", "product_category", "channel", "product_item_dsct_amount"])
    lines = lines.filter(F.col("id").isNotNull() & F.col("transaction_date").between(_day(first), _day(last)))
    detail = lines.groupBy("itc_company_id", "product_category", "id").agg(
        F.max(upper_trim("channel") == "ONLINE").alias("online"),
        F.max(F.col("product_item_dsct_amount") > 0).alias("discount")).withColumn("level", F.lit(2))
    total = detail.groupBy("itc_company_id", F.lit(TOTAL).alias("product_category"), "id").agg(
        F.max("online").alias("online"), F.max("discount").alias("discount")).withColumn("level", F.lit(1))
    holders = read_table(spark, root, "card_spend").filter(F.col("id").isNotNull() & (F.col("card_type") == "CREDITO"))
    buyers = detail.unionByName(total).join(
        holders.select("id").distinct().withColumn("card", F.lit(True)), "id", "left")
    rates = conditional_rates(buyers, ["itc_company_id", "product_category", "level"],
                              {name: F.col(name) for name in ("online", "discount", "card")})
    return rates.select("itc_company_id", "product_category", "level", F.col("base").alias("customers"),
                        *[c for name in ("online", "discount", "card")
                          for c in (F.col(name).alias(f"{name}_customers"), F.col(f"{name}_pct"))])


def card_features(cards: DataFrame, as_of: dt.date, windows: Sequence[int] = WINDOWS) -> DataFrame:
    """Card purchases in soles per customer, merchant category and trailing window, by credit and debit."""
    day = F.to_date("txn_ts")
    bought = cards.filter(F.col("id").isNotNull() & (F.col("currency") == "PEN") & (F.col("amount") > 0)
                          & (day < _day(as_of)) & (day >= _day(add_months(as_of, -max(windows)))))
    # Repeated transactions are copies, so a distinct leaves one row per transaction.
    bought = bought.select("txn_id", "id", "mcc", "amount", "card_type", day.alias("day")).distinct()
    kinds = {"": F.lit(True), "credit_": F.col("card_type") == "CREDITO", "debit_": F.col("card_type") == "DEBITO"}
    measures = [f"{kind}{what}" for kind in kinds for what in ("transactions", "amount")]
    sums = []
    for n in windows:
        for kind, cond in kinds.items():
            inside = cond & (F.col("day") >= _day(add_months(as_of, -n)))
            sums += [F.count_if(inside).alias(f"{kind}transactions_{n}"),
                     F.coalesce(F.sum(F.when(inside, F.col("amount"))), F.lit(0)).cast(MONEY).alias(f"{kind}amount_{n}")]
    long = _per_window(bought.groupBy("id", "mcc").agg(*sums), ["id", "mcc"], measures, windows)
    return long.filter("transactions > 0").select(
        "id", "mcc", "window_months", _day(as_of).alias("snapshot_month"), *measures)


def digital_profile(lines: DataFrame, events: DataFrame, as_of: dt.date) -> DataFrame:
    """Last online and store purchase and the devices used in the month before ``as_of``, per customer and company.

    Every figure is a maximum, so repeated lines and redelivered events change nothing.
    """
    month, end = add_months(as_of, -1), as_of - dt.timedelta(days=1)
    sales = lines.filter(F.col("transaction_type").isin(*SALE_TYPES) & F.col("id").isNotNull()
                         & (F.col("transaction_date") < _day(as_of)))
    seen = F.to_date("event_ts")
    web = events.filter(F.col("id").isNotNull() & F.col("itc_company_id").isNotNull()
                        & seen.between(_day(month), _day(end)))
    rows = sales.select("id", "itc_company_id", "transaction_date", upper_trim("channel").alias("channel")).unionByName(
        web.select("id", "itc_company_id", upper_trim("device").alias("device")), allowMissingColumns=True)
    channels, devices = {"online": "ONLINE", "store": "PRESENCIAL"}, ["APP", "WEB", "MWEB"]
    out = rows.groupBy("id", "itc_company_id").agg(
        *[F.max(F.when(F.col("channel") == value, F.col("transaction_date"))).alias(f"last_{name}")
          for name, value in channels.items()],
        *[F.max(F.when(F.col("device") == d, 1).otherwise(0)).alias(f"device_{d.lower()}") for d in devices])
    return out.select(
        "id", "itc_company_id", _day(as_of).alias("snapshot_month"), *[f"last_{c}" for c in channels],
        *[F.datediff(_day(end), f"last_{c}").alias(f"days_since_{c}") for c in channels],
        *[F.when(F.col(f"last_{c}") >= _day(month), 1).otherwise(0).alias(f"{c}_active") for c in channels],
        *[f"device_{d.lower()}" for d in devices])


def publish_snapshot(snapshot: DataFrame, path: str, keys: Sequence[str]) -> DataFrame:
    """Replace the snapshot's own months in the table at ``path``; returns the stored snapshot.

    A repeated key stops the write, so a faulty snapshot never reaches readers.
    """
    ready = settle(snapshot, "snapshot")
    # Equal keys have equal hashes, which are small to shuffle; only repeated ones call for the keys themselves.
    key = ["snapshot_month", *keys]
    repeated = [ready.groupBy(*by).count().filter("count > 1") for by in ([F.xxhash64(*key)], key)]
    if not any(found.isEmpty() for found in repeated):
        raise ValueError(f"the snapshot repeats a key of {', '.join(keys)}; nothing is published")
    replace_partitions(ready, path, ["snapshot_month"], as_dealt=True)
    return ready


def card_purchase_features(spark: SparkSession, root: str, as_of: dt.date = RUN, path: str | None = None) -> DataFrame:
    """Monthly snapshot of card purchases per customer and merchant category, stored under its month."""
    snapshot = card_features(read_table(spark, root, "card_spend"), as_of)
    return publish_snapshot(snapshot, path or run_folder(spark, "card_features"), ["id", "mcc", "window_months"])


def digital_activity_profile(spark: SparkSession, root: str, as_of: dt.date = RUN,
                             path: str | None = None) -> DataFrame:
    """Monthly snapshot of online and store activity per customer and company, stored under its month."""
    snapshot = digital_profile(read_table(spark, root, "retail_lines"), read_table(spark, root, "browse_events"), as_of)
    return publish_snapshot(snapshot, path or run_folder(spark, "digital_profile"), ["id", "itc_company_id"])


def monthly_attributes_run(spark: SparkSession, root: str, first: dt.date = D(2026, 6, 1), last: dt.date = D(2026, 9, 1),
                           path: str | None = None, raise_on_failure: bool = False) -> DataFrame:
    """Build the retail, card and web attribute tables of each run month in order, and report what was stored.

    A month whose previous calendar month has no sales is STOPPED before anything is
    written, and later months are SKIPPED. With ``raise_on_failure`` the job then ends in
    error (``RunFailed``, which carries the report). ``path`` is the folder of the three tables.
    """
    target = path or run_folder(spark, "customer_attributes")
    lines, cards, events = (read_table(spark, root, t) for t in ("retail_lines", "card_spend", "browse_events"))
    sales = sales_lines(lines, ["id", "itc_company_id", "transaction_ticket"])
    families = {
        "monthly_retail_features": (lambda run: window_features(sales, run, WINDOWS, RETAIL_COMPANIES),
                                    ["id", "itc_company_id", "window_months"]),
        "card_purchase_features": (lambda run: card_features(cards, run), ["id", "mcc", "window_months"]),
        "digital_activity_profile": (lambda run: digital_profile(lines, events, run), ["id", "itc_company_id"]),
    }
    report, status, run = [], "SUCCESS", first
    while run <= last:
        if status != "SUCCESS":
            status = "SKIPPED"
        elif lines.filter(F.col("transaction_type").isin(*SALE_TYPES) & F.col("transaction_date").between(
                _day(add_months(run, -1)), _day(run - dt.timedelta(days=1)))).isEmpty():
            status = "STOPPED"
        for name, (build, keys) in families.items():
            rows = customers = 0
            if status == "SUCCESS":
                stored = publish_snapshot(build(run), f"{target}/{name}", keys)
                rows, customers = stored.agg(F.count(F.lit(1)), F.count_distinct("id")).first()
            report.append((run, name, status, rows, customers))
        run = add_months(run, 1)
    out = spark.createDataFrame(report, "run_month date, table_name string, status string, rows_written bigint, "
                                        "customers bigint")
    if raise_on_failure and status != "SUCCESS":
        raise RunFailed(out)
    return out
