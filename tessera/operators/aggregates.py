"""Aggregation and reshaping: summaries, rollups, sketches, sets, pivots and nesting."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.operators.clean import attach_totals

MONEY = "decimal(18,2)"
TOTAL = "TOTAL"

# HLL sketches: 2^15 registers keep the relative standard error near 0.6%, and
# small sets stay in exact list mode, so per-cell estimates sit well inside 2%.
SKETCH_LG_K = 15


def sales_summary(lines: DataFrame, by: Sequence[str], online: Column | None = None,
                  store: Column | None = None) -> DataFrame:
    """Amount, distinct tickets, active customers, ratio-of-sums averages and a channel split."""
    aggs = [F.sum("amount").alias("amount"),
            F.count_distinct("transaction_ticket").alias("tickets"),
            F.count_distinct("id").alias("customers")]
    if online is not None:
        aggs.append(F.sum(F.when(online, F.col("amount"))).alias("online_amount"))
    if store is not None:
        aggs.append(F.sum(F.when(store, F.col("amount"))).alias("store_amount"))
    out = lines.groupBy(*by).agg(*aggs)
    a = F.col("amount").cast("double")
    return out.withColumns({
        "avg_ticket": F.try_divide(a, F.when(F.col("tickets") > 0, F.col("tickets")).cast("double")),
        "spend_per_customer": F.try_divide(a, F.when(F.col("customers") > 0, F.col("customers")).cast("double")),
    })


def rollup_report(lines: DataFrame, dims: Sequence[str], amount: str = "amount",
                  distinct: Mapping[str, str] | None = None, label: str = TOTAL) -> DataFrame:
    """Detail rows, subtotals and a grand total; subtotal cells are labelled ``label``.

    ``grouping_id`` tells a subtotal apart from a real NULL value, which stays NULL.
    ``level`` counts the grouped dimensions (2 = detail for two dims, 0 = grand total).
    Lines are summed per dimensions and distinct values first, as the levels multiply rows.
    """
    distinct = dict(distinct or {})
    lines = lines.groupBy(*dict.fromkeys([*dims, *distinct.values()])).agg(F.sum(amount).alias(amount))
    aggs = [F.sum(amount).alias(amount)] + [F.count_distinct(c).alias(n) for n, c in distinct.items()]
    out = lines.rollup(*dims).agg(*aggs, *[F.grouping(d).alias(f"__g_{d}") for d in dims])
    level = sum((1 - F.col(f"__g_{d}") for d in dims), F.lit(0))
    cols = [F.when(F.col(f"__g_{d}") == 1, F.lit(label)).otherwise(F.col(d)).alias(d) for d in dims]
    return out.select(*cols, level.cast("int").alias("level"), F.col(amount).cast(MONEY).alias(amount),
                      *distinct.keys())


def hierarchy_report(lines: DataFrame, levels: Sequence[str], amount: str = "amount",
                     buyer: str = "id") -> DataFrame:
    """Amount and distinct buyers for every label of each hierarchy level on its own."""
    pairs = F.explode(F.array(*[F.struct(F.lit(lv).alias("level"), F.col(lv).alias("label"))
                                for lv in levels])).alias("h")
    long = lines.select(buyer, amount, pairs).select(buyer, amount, "h.*").filter(F.col("label").isNotNull())
    out = long.groupBy("level", "label").agg(F.sum(amount).alias("amount"),
                                             F.count_distinct(buyer).alias("buyers"))
    return out.select("level", "label", F.col("amount").cast(MONEY).alias("amount"), "buyers",
                      F.try_divide(F.col("amount").cast("double"), F.col("buyers").cast("double"))
                      .alias("spend_per_buyer"))


def build_sketch_cube(lines: DataFrame, dims: Sequence[str], ids: Mapping[str, str],
                      amount: str = "amount", lg_k: int = SKETCH_LG_K) -> DataFrame:
    """Exact sums and line counts plus one mergeable HLL sketch per id column and cell."""
    aggs = [F.sum(amount).cast(MONEY).alias(amount), F.count(F.lit(1)).alias("lines")]
    aggs += [F.hll_sketch_agg(col, lg_k).alias(name) for name, col in ids.items()]
    return lines.groupBy(*dims).agg(*aggs)


def estimate(sketch: str) -> Column:
    """Distinct-count estimate of an HLL sketch column, as a double."""
    return F.hll_sketch_estimate(F.col(sketch)).cast("double")


def merge_sketches(cube: DataFrame, by: Sequence[str], periods: Mapping[str, Column],
                   sketches: Sequence[str], amount: str = "amount") -> DataFrame:
    """Roll cube cells up to named periods (a cell may belong to several) by sketch union.

    Distinct counts over a period come from the union of the cells' sketches, never
    from summing per-cell counts.
    """
    tags = F.filter(F.array(*[F.when(cond, F.lit(name)) for name, cond in periods.items()]),
                    lambda x: x.isNotNull())
    tagged = cube.withColumn("period", F.explode(tags))
    aggs = [F.sum(amount).cast(MONEY).alias(amount)]
    aggs += [F.hll_union_agg(s, True).alias(s) for s in sketches]
    return tagged.groupBy(*by, "period").agg(*aggs)


def combinations(df: DataFrame, key: str, member: str, sep: str = "+") -> DataFrame:
    """Per key: sorted distinct members, joined label and how many (a set per key is small)."""
    out = df.filter(F.col(member).isNotNull()).groupBy(key).agg(
        F.array_sort(F.collect_set(member)).alias("members"))
    return out.select(key, "members", F.array_join("members", sep).alias("label"),
                      F.size("members").cast("int").alias("n_members"))


def overlap_report(combos: DataFrame, top_bucket: int = 3) -> DataFrame:
    """Customers per member combination and per number of members (1, 2, ... top_bucket+)."""
    by_combo = combos.groupBy("label").agg(F.count(F.lit(1)).alias("customers"))
    bucket = F.when(F.col("n_members") >= top_bucket, F.lit(f"{top_bucket}+")).otherwise(
        F.col("n_members").cast("string"))
    by_count = combos.groupBy(bucket.alias("label")).agg(F.count(F.lit(1)).alias("customers"))
    out = (by_combo.select(F.lit("combination").alias("kind"), F.col("label").alias("group_label"), "customers")
           .unionByName(by_count.select(F.lit("count").alias("kind"), F.col("label").alias("group_label"),
                                        "customers")))
    total = combos.agg(F.count(F.lit(1)).alias("__all"))
    return (attach_totals(out, total)
            .withColumn("share", F.col("customers") / F.col("__all").cast("double")).drop("__all"))


def pivot_flags(df: DataFrame, key: str, columns: Mapping[str, Column]) -> DataFrame:
    """One 0/1 column per named condition; a key with no matching row gets 0, never NULL."""
    return df.groupBy(key).agg(*[F.max(F.when(cond, 1).otherwise(0)).cast("int").alias(name)
                                 for name, cond in columns.items()])


def unpivot_sums(df: DataFrame, columns: Sequence[str], name: str = "column",
                 value: str = "value") -> DataFrame:
    """Sum every column over all rows, then turn the one wide row into (column, value) rows."""
    sums = df.agg(*[F.coalesce(F.sum(c), F.lit(0)).cast("bigint").alias(c) for c in columns])
    return sums.unpivot([], list(columns), name, value)


def pivot_attributes(eav: DataFrame, attributes: Sequence[str], key: str = "id",
                     name: str = "attribute_name", value: str = "attribute_value") -> DataFrame:
    """Attribute-value rows to one column per listed attribute (greatest text wins per key)."""
    return eav.groupBy(key).pivot(name, list(attributes)).agg(F.max(value))


def nest_detail(df: DataFrame, key: str, element: Sequence[Column], sort_field: str,
                name: str = "items") -> DataFrame:
    """Pack one sorted array of structs per key (rows must already be one per key and element)."""
    st = F.struct(*element)
    arr = F.array_sort(F.collect_list(st), lambda a, b: F.when(a[sort_field] < b[sort_field], -1)
                       .when(a[sort_field] > b[sort_field], 1).otherwise(0))
    return df.groupBy(key).agg(arr.alias(name))


def unnest_detail(df: DataFrame, col: str, keep: Sequence[str]) -> DataFrame:
    """Back to one row per array element; rows with a NULL or empty array are dropped."""
    return df.select(*keep, F.inline(col))


def conditional_rates(df: DataFrame, dims: Sequence[str], conditions: Mapping[str, Column],
                      distinct: str | None = None, weight: str | None = None) -> DataFrame:
    """Per group: a base measure and, per named condition, its count (or weight) and rate.

    The base is distinct ``distinct`` values when given (e.g. customers), else the sum
    of ``weight``, else rows. ``<name>`` is the measure among rows meeting the
    condition and ``<name>_pct`` = 100 * part / base rounded to 2 places, NULL when the
    base is 0: penetration, coverage, redemption.
    """
    def measure(cond: Column | None) -> Column:
        if distinct:
            return F.count_distinct(F.col(distinct) if cond is None else F.when(cond, F.col(distinct)))
        if weight:
            return F.sum(F.col(weight) if cond is None else F.when(cond, F.col(weight)))
        return F.count(F.lit(1)) if cond is None else F.count_if(cond)

    out = df.groupBy(*dims).agg(measure(None).alias("base"),
                                *[measure(c).alias(n) for n, c in conditions.items()])
    base = F.col("base").cast("double")
    return out.withColumns({f"{n}_pct": F.round(F.try_divide(F.col(n).cast("double") * 100.0,
                                                              F.when(base != 0, base)), 2)
                            for n in conditions})
