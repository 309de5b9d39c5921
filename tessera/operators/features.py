"""Customer features, segments and period comparisons over sale lines.

Inputs are sale lines as produced by ``retail.sales_lines``: one row per line with
``id``, ``itc_company_id``, ``transaction_ticket``, ``transaction_date``,
``month`` and a parsed ``amount``. Windows are whole calendar months before a run
date; a window of N months ends the day before the run month starts.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MONEY = "decimal(18,2)"


def add_months(day: dt.date, months: int) -> dt.date:
    """Calendar month arithmetic on the first day of a month."""
    total = day.year * 12 + (day.month - 1) + months
    return dt.date(total // 12, total % 12 + 1, 1)


def _d(day) -> Column:
    return F.lit(day).cast("date")


def window_features(lines: DataFrame, as_of: dt.date, windows: Sequence[int],
                    companies: Sequence[str], key: str = "id", company: str = "itc_company_id") -> DataFrame:
    """Per customer, company and trailing window: amount, min/max line, tickets, days, averages, bought.

    Customers are the non-NULL keys with a line in the longest window; every
    customer gets a row for every company and window, zero-filled. Distinct tickets
    and days of all windows come from two narrow pre-aggregations (per day, and per
    ticket with its latest day), so no per-window distinct count multiplies rows.
    """
    longest = max(windows)
    start = add_months(as_of, -longest)
    end = as_of - dt.timedelta(days=1)
    base = (lines.filter(F.col(key).isNotNull() & F.col("transaction_date").between(_d(start), _d(end)))
            .select(key, company, "transaction_ticket", "transaction_date", "amount"))
    days = base.groupBy(key, company, "transaction_date").agg(
        F.sum("amount").alias("s"), F.min("amount").alias("mn"), F.max("amount").alias("mx"))
    tickets = base.groupBy(key, company, "transaction_ticket").agg(F.max("transaction_date").alias("d"))

    def since(n: int) -> Column:
        return _d(add_months(as_of, -n))

    day_aggs, ticket_aggs = [], []
    for n in windows:
        in_w = F.col("transaction_date") >= since(n)
        day_aggs += [
            F.sum(F.when(in_w, F.col("s"))).alias(f"amount_{n}"),
            F.min(F.when(in_w, F.col("mn"))).alias(f"min_{n}"),
            F.max(F.when(in_w, F.col("mx"))).alias(f"max_{n}"),
            F.count_if(in_w).alias(f"days_{n}"),
        ]
        ticket_aggs.append(F.count_if(F.col("d") >= since(n)).alias(f"tickets_{n}"))
    per_day = days.groupBy(key, company).agg(*day_aggs)
    per_ticket = tickets.groupBy(key, company).agg(*ticket_aggs)
    wide = per_day.join(per_ticket, [key, company], "full")

    # Joined before the windows become rows, which would multiply what is shuffled.
    customers = base.select(key).distinct()
    grid = customers.select(key, F.explode(F.array(*[F.lit(c) for c in companies])).alias(company))
    out = grid.join(wide, [key, company], "left").select(key, company, F.inline(F.array(*[
        F.struct(F.lit(n).cast("int").alias("window_months"),
                 F.col(f"amount_{n}").alias("amount"), F.col(f"min_{n}").alias("min_line"),
                 F.col(f"max_{n}").alias("max_line"), F.col(f"tickets_{n}").alias("tickets"),
                 F.col(f"days_{n}").alias("days"))
        for n in windows])))
    tickets_col = F.coalesce(F.col("tickets"), F.lit(0)).cast("bigint")
    amount = F.coalesce(F.col("amount"), F.lit(0)).cast(MONEY)
    return out.select(
        key, company, "window_months", _d(as_of).alias("snapshot_month"),
        amount.alias("amount"),
        F.col("min_line").cast(MONEY).alias("min_line"),
        F.col("max_line").cast(MONEY).alias("max_line"),
        tickets_col.alias("tickets"),
        F.coalesce(F.col("days"), F.lit(0)).cast("bigint").alias("days"),
        F.when(tickets_col > 0, amount.cast("double") / tickets_col).alias("avg_ticket"),
        F.when(tickets_col > 0, amount.cast("double") / F.col("window_months")).alias("monthly_mean"),
        F.when(tickets_col > 0, 1).otherwise(0).cast("int").alias("bought"),
    )


def recency(lines: DataFrame, as_of: dt.date, by: Sequence[str] = ("id", "itc_company_id")) -> DataFrame:
    """Last purchase before ``as_of`` and days from it to the day before ``as_of``.

    Customers without purchases get no row (never a 0).
    """
    end = as_of - dt.timedelta(days=1)
    base = lines.filter(F.col("id").isNotNull() & (F.col("transaction_date") < _d(as_of)))
    out = base.groupBy(*by).agg(F.max("transaction_date").alias("last_purchase"))
    return out.withColumn("days_since", F.datediff(_d(end), F.col("last_purchase")).cast("int"))


def spend_split(lines: DataFrame, by: Sequence[str], parts: dict[str, Column],
                total: str = "amount") -> DataFrame:
    """Amount per group and the amount of each named part (a condition on the line)."""
    aggs = [F.sum("amount").alias(total)]
    aggs += [F.sum(F.when(cond, F.col("amount"))).alias(name) for name, cond in parts.items()]
    return lines.groupBy(*by).agg(*aggs)


def consecutive_months(lines: DataFrame, months: Sequence[dt.date], key: str = "id") -> DataFrame:
    """Per customer, how many of ``months`` hold a line and whether all of them do."""
    first, last = min(months), add_months(max(months), 1) - dt.timedelta(days=1)
    base = lines.filter(F.col(key).isNotNull() & F.col("transaction_date").between(_d(first), _d(last)))
    out = base.groupBy(key).agg(F.count_distinct("month").cast("int").alias("months_bought"))
    return out.withColumn("consecutive_3" if len(months) == 3 else f"consecutive_{len(months)}",
                          F.col("months_bought") == len(months))


def channel_segment(tickets: DataFrame, digital: str = "digital_tickets", store: str = "store_tickets") -> DataFrame:
    """OMNICANAL when both counts are positive, DIGITAL or TIENDA when one is, else NULL."""
    d, s = F.col(digital), F.col(store)
    seg = (F.when((d > 0) & (s > 0), "OMNICANAL").when(d > 0, "DIGITAL").when(s > 0, "TIENDA"))
    return tickets.withColumn("segment", seg)


def value_tiers(amounts: DataFrame, cap: float = 10000.0, by: Sequence[str] = (),
                amount: str = "amount") -> DataFrame:
    """VIP / TOP / REGULAR tiers from capped means, globally or per ``by`` group.

    Among positive amounts: t1 = mean of amounts below the cap; t2 = mean of amounts
    strictly between t1 and the cap (NULL if none: nobody is VIP). Thresholds are one
    row per group, joined back by the group key.
    """
    pos = amounts.filter(F.col(amount) > 0)
    keys = list(by) or ["__all"]
    if not by:
        pos = pos.withColumn("__all", F.lit(1))
    a = F.col(amount).cast("double")
    # Thresholds are one row per group (per period, or a single row): always broadcast,
    # so the customers are never shuffled onto the few group keys.
    t1 = pos.groupBy(*keys).agg(F.avg(F.when(a < cap, a)).alias("t1"))
    with_t1 = pos.join(F.broadcast(t1), keys, "left")
    t2 = with_t1.groupBy(*keys).agg(
        F.max("t1").alias("t1"),
        F.avg(F.when((a > F.col("t1")) & (a < cap), a)).alias("t2"))
    out = pos.join(F.broadcast(t2), keys, "left")
    tier = (F.when(F.col("t2").isNotNull() & (a >= F.col("t2")), "CLIENTE VIP")
            .when(F.col("t1").isNotNull() & (a >= F.col("t1")), "CLIENTE TOP")
            .otherwise("CLIENTE REGULAR"))
    out = out.withColumn("tier", tier)
    return out.drop("__all") if not by else out


def month_sums(lines: DataFrame, by: Sequence[str], months: dict[str, tuple[dt.date, dt.date]]) -> DataFrame:
    """Per group, the amount in each named inclusive month range (0 when none)."""
    aggs = [F.coalesce(F.sum(F.when(F.col("month").between(_d(a), _d(b)), F.col("amount"))),
                       F.lit(0)).cast(MONEY).alias(name) for name, (a, b) in months.items()]
    lo = min(a for a, _ in months.values())
    hi = max(b for _, b in months.values())
    present = F.lit(False)
    for a, b in months.values():
        present = present | F.col("month").between(_d(a), _d(b))
    return lines.filter(F.col("month").between(_d(lo), _d(hi)) & present).groupBy(*by).agg(*aggs)


def pct_change(new: str, old: str) -> Column:
    """``100 * (new - old) / old`` rounded to 2 places; NULL when ``old`` is 0."""
    o = F.col(old).cast("double")
    return F.round(F.try_divide((F.col(new).cast("double") - o) * 100.0, F.when(o != 0, o)), 2)


def trend_summary(monthly: DataFrame, by: Sequence[str], period: str = "month",
                  measure: str = "amount") -> DataFrame:
    """Total, first/last period, change, best and worst period (ties to the earlier) and direction."""
    m = F.col(measure)
    out = monthly.groupBy(*by).agg(
        F.sum(measure).alias("total"),
        F.min(period).alias("first_month"),
        F.max(period).alias("last_month"),
        F.min_by(measure, F.col(period)).alias("__first_amount"),
        F.max_by(measure, F.col(period)).alias("__last_amount"),
        F.max(F.struct(m.alias("v"), F.datediff(F.lit("9999-12-31").cast("date"), F.col(period)).alias("p"),
                       F.col(period).alias("m"))).getField("m").alias("best_month"),
        F.min(F.struct(m.alias("v"), F.col(period).alias("m"))).getField("m").alias("worst_month"),
    )
    change = (F.col("__last_amount") - F.col("__first_amount"))
    return out.select(
        *by, F.col("total").cast(MONEY).alias("total"), "first_month", "last_month",
        change.cast(MONEY).alias("change"), "best_month", "worst_month",
        F.when(change > 0, "up").when(change < 0, "down").otherwise("flat").alias("direction"))


def intent_flags(events: DataFrame, as_of: dt.datetime, actions: Mapping[str, str],
                 windows: Mapping[str, dt.datetime], key: Sequence[str] = ("id", "category")) -> DataFrame:
    """0/1 per action and named window, plus ``any_intent``.

    ``windows`` maps an output suffix to the instant at which the window starts; all end
    just before ``as_of``. ``actions`` maps an output prefix to the action value (compared
    case-insensitively after trimming). Redelivered copies change nothing because flags
    are maxima.
    """
    def instant(value: dt.datetime) -> Column:
        return F.lit(str(value)).cast("timestamp")

    base = events.filter(
        F.col(key[0]).isNotNull() & F.col(key[1]).isNotNull()
        & (F.col("event_ts") >= instant(min(windows.values()))) & (F.col("event_ts") < instant(as_of)))
    act = F.lower(F.trim(F.col("action")))
    flags = {f"{prefix}_{window}": (act == value) & (F.col("event_ts") >= instant(start))
             for window, start in windows.items() for prefix, value in actions.items()}
    out = base.groupBy(*key).agg(*[F.max(F.when(cond, 1).otherwise(0)).cast("int").alias(name)
                                   for name, cond in flags.items()])
    return out.withColumn("any_intent", F.greatest(*flags).cast("int"))
