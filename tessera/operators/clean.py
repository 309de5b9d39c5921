"""Projection, filtering and cleaning operators."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DateType, StructType

from tessera.functions.scalars import clean_label, strict_date

ALL_TOKEN = "ALL"


def conform(df: DataFrame, schema: StructType, mapping: Mapping[str, str | Column] | None = None) -> DataFrame:
    """Select, rename and safely cast to ``schema``.

    ``mapping`` gives the source column name or expression of a target column (the
    default is the same name). Bad values become NULL instead of failing the job;
    text dates must be exactly ``yyyy-MM-dd``. Target columns with no source become
    typed NULLs.
    """
    mapping = dict(mapping or {})
    present = set(df.columns)
    cols = []
    for field in schema.fields:
        src = mapping.get(field.name, field.name)
        if isinstance(src, str):
            if src not in present:
                cols.append(F.lit(None).cast(field.dataType).alias(field.name))
                continue
            src_col = F.col(src)
            src_type = df.schema[src].dataType
        else:
            src_col, src_type = src, None
        cols.append(_safe_cast(src_col, src_type, field.dataType).alias(field.name))
    return df.select(*cols)


def _safe_cast(c: Column, src_type: DataType | None, target: DataType) -> Column:
    if src_type is not None and src_type == target:
        return c
    if isinstance(target, DateType) and (src_type is None or src_type.typeName() == "string"):
        return strict_date(c)
    return c.try_cast(target)


def with_audit(df: DataFrame, source: str, user: Column | str | None = None,
               at: Column | None = None, at_col: str = "load_date") -> DataFrame:
    """Stamp record source, load time and creating user (defaults: now, the running user)."""
    user_col = F.current_user() if user is None else (F.lit(user) if isinstance(user, str) else user)
    return df.withColumns({
        "record_source": F.lit(source),
        at_col: F.current_timestamp() if at is None else at,
        "creation_user": user_col,
    })


def drop_null_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Drop rows with any NULL key column."""
    cond = F.lit(True)
    for k in keys:
        cond = cond & F.col(k).isNotNull()
    return df.filter(cond)


def dedup_latest(df: DataFrame, keys: Sequence[str], order_by: Sequence[str | Column]) -> DataFrame:
    """One row per key: the greatest by ``order_by`` (NULL lowest), remaining columns breaking ties.

    Expressed as ``max(struct(...))`` in a grouped aggregate rather than a window, so
    partial aggregation collapses a hot key on the map side instead of sending all of
    its rows to one task. Order columns are compared first, then every other column,
    which makes the pick repeatable even on full ties.
    """
    order_exprs = [F.col(o) if isinstance(o, str) else o for o in order_by]
    order_fields = [e.alias(f"__o{i}") for i, e in enumerate(order_exprs)]
    rest = [c for c in df.columns if c not in keys]
    best = F.max(F.struct(*order_fields, *[F.col(c) for c in rest])).alias("__best")
    return (df.groupBy(*keys).agg(best)
            .select(*keys, *[F.col(f"__best.{c}").alias(c) for c in rest])
            .select(*df.columns))


def facet_filter(df: DataFrame, selections: Mapping[str, object]) -> DataFrame:
    """AND of multi-select filters. NULL, an empty list or ``'ALL'`` switches a facet off.

    Only active facets reach the plan, so a switched-off facet costs nothing.
    """
    out = df
    for col, sel in selections.items():
        if sel is None or sel == ALL_TOKEN:
            continue
        values = [sel] if isinstance(sel, str) else list(sel)
        if not values or ALL_TOKEN in values:
            continue
        out = out.filter(F.col(col).isin(*values))
    return out


def normalize_labels(df: DataFrame, cols: Sequence[str], blanks: Sequence[str] = ("", "-"),
                     default: str = "NO DEFINIDO") -> DataFrame:
    """Trim and upper-case labels; NULL and blank tokens become ``default``."""
    return df.withColumns({c: clean_label(c, blanks, default) for c in cols})


def fill_defaults(df: DataFrame, defaults: Mapping[str, object]) -> DataFrame:
    """Zero-fill (or default-fill) measures left NULL by outer joins."""
    return df.withColumns({c: F.coalesce(F.col(c), F.lit(v)) for c, v in defaults.items()})


def select_audience(df: DataFrame, predicate: Column, *allowed: DataFrame, key: str = "id") -> DataFrame:
    """Rows matching ``predicate`` whose key is present in every ``allowed`` frame."""
    out = df.filter(predicate)
    for other in allowed:
        out = out.join(other.select(key).filter(F.col(key).isNotNull()).distinct(), key, "left_semi")
    return out


def attach_totals(df: DataFrame, totals: DataFrame) -> DataFrame:
    """Give every row the columns of a one-row aggregate (a broadcast equi-join on a constant)."""
    one = "__one"
    return (df.withColumn(one, F.lit(1))
            .join(F.broadcast(totals.withColumn(one, F.lit(1))), one, "inner").drop(one))
