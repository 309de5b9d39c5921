"""Windows, ranking, top-k and picking one row per group.

Windows partitioned by a customer id would send a hot id (a walk-in card holding a
large share of all lines) to one task. Operators here therefore either work on
rows that are already aggregated (a bounded number per group), or pick with
grouped ``max(struct(...))`` aggregates that combine on the map side, or split a
hot group on a finer key and stitch the pieces with a small second window.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def share_of_total(df: DataFrame, measure: str, within: Sequence[str] = (), name: str = "share") -> DataFrame:
    """Add ``measure / total`` of the whole frame or of each ``within`` group (aggregated rows only)."""
    w = Window.partitionBy(*within) if within else Window.partitionBy()
    total = F.sum(measure).over(w)
    return df.withColumn(name, F.try_divide(F.col(measure).cast("double"), F.when(total != 0, total).cast("double")))


def collapse_tail(df: DataFrame, dim: str, measure: str, within: Sequence[str] = (),
                  min_share: float = 0.01, other_label: str = "OTROS") -> DataFrame:
    """Merge groups whose share is strictly below ``min_share`` into one ``other_label`` row.

    Shares are recomputed on the merged rows. Input holds one row per (within, dim).
    """
    shared = share_of_total(df, measure, within, "__share")
    label = F.when(F.col("__share") < min_share, F.lit(other_label)).otherwise(F.col(dim))
    merged = (shared.withColumn(dim, label)
              .groupBy(*within, dim).agg(F.sum(measure).alias(measure)))
    return share_of_total(merged, measure, within, "share")


def rank_within(df: DataFrame, by: Sequence[str], order: Sequence[Column],
                tie_break: Sequence[Column] = ()) -> DataFrame:
    """Rank with gaps, dense rank and row number (ties in row number broken by ``tie_break``)."""
    w = Window.partitionBy(*by).orderBy(*order)
    w_rows = Window.partitionBy(*by).orderBy(*order, *tie_break)
    return df.withColumns({
        "rnk": F.rank().over(w).cast("int"),
        "dense_rnk": F.dense_rank().over(w).cast("int"),
        "row_num": F.row_number().over(w_rows).cast("int"),
    })


def running_metrics(df: DataFrame, by: Sequence[str], order: str, col: str,
                    moving_rows: int = 3) -> DataFrame:
    """Running total and moving mean over this row and the ``moving_rows - 1`` before it."""
    w = Window.partitionBy(*by).orderBy(order)
    return df.withColumns({
        "running_total": F.sum(col).over(w.rowsBetween(Window.unboundedPreceding, 0)),
        f"moving_avg_{moving_rows}": F.avg(F.col(col).cast("double")).over(w.rowsBetween(-(moving_rows - 1), 0)),
    })


def neighbours(df: DataFrame, key: Sequence[str], split: str, order: str, value: str,
               prev_name: str = "prev", next_name: str = "next") -> DataFrame:
    """Previous and next ``value`` within each ``key`` group ordered by (``split``, ``order``).

    Skew-safe ``lag``/``lead``: the window runs per (key, split) piece -- e.g. per
    customer and day -- so a hot key is spread over many tasks. The first and last
    row of each piece are then linked across pieces with a second window over one
    row per piece, which stays small (pieces per key, not rows per key).
    """
    piece = [*key, split]
    w = Window.partitionBy(*piece).orderBy(order)
    local = df.withColumns({
        "__prev": F.lag(value).over(w),
        "__next": F.lead(value).over(w),
        "__first": F.row_number().over(w) == 1,
        "__last": F.lead(F.lit(1)).over(w).isNull(),
    })
    # One row per piece with its first and last value, taken from the same windowed
    # rows (so the input is scanned and shuffled once), then linked across pieces.
    ends = (local.filter(F.col("__first") | F.col("__last"))
            .groupBy(*piece).agg(F.max(F.when(F.col("__first"), F.col(value))).alias("__head"),
                                 F.max(F.when(F.col("__last"), F.col(value))).alias("__tail")))
    wp = Window.partitionBy(*key).orderBy(split)
    ends = ends.select(*piece,
                       F.lag("__tail").over(wp).alias("__piece_prev"),
                       F.lead("__head").over(wp).alias("__piece_next"))
    out = local.join(ends, [*piece], "inner")
    return out.select(
        *df.columns,
        F.when(F.col("__first"), F.col("__piece_prev")).otherwise(F.col("__prev")).alias(prev_name),
        F.when(F.col("__last"), F.col("__piece_next")).otherwise(F.col("__next")).alias(next_name))


def argmax(df: DataFrame, by: Sequence[str], order: Sequence[Column], keep: Sequence[str],
           prefix: str = "") -> DataFrame:
    """One row per ``by`` group: the greatest by ``order`` (a struct compare, NULL lowest).

    A grouped aggregate, so each map task pre-picks its own best row per group.
    """
    fields = [o.alias(f"__k{i}") for i, o in enumerate(order)]
    best = F.max(F.struct(*fields, *[F.col(c) for c in keep])).alias("__best")
    return df.groupBy(*by).agg(best).select(*by, *[F.col(f"__best.{c}").alias(prefix + c) for c in keep])


def top_n_per_group(df: DataFrame, by: Sequence[str], order: Sequence[Column], n: int,
                    position: str = "position") -> DataFrame:
    """The first ``n`` rows per group (input must already be aggregated to a bounded size per group)."""
    w = Window.partitionBy(*by).orderBy(*order)
    return df.withColumn(position, F.row_number().over(w).cast("int")).filter(F.col(position) <= n)


def top_k(df: DataFrame, order: Sequence[Column], k: int, position: str = "position") -> DataFrame:
    """Global top ``k``: Spark's take-ordered keeps ``k`` rows per task, then merges them."""
    top = df.orderBy(*order).limit(k)
    w = Window.orderBy(*order)
    return top.withColumn(position, F.row_number().over(w).cast("int"))


def union_all(frames: Sequence[DataFrame]) -> DataFrame:
    """Stack frames by column name, keeping duplicates."""
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f, allowMissingColumns=True)
    return out
