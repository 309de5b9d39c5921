"""Scalar column expressions.

Every function returns a ``Column`` built from Spark's own functions, so it stays
inside whole-stage code generation; nothing here runs Python per row.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

ColumnOrName = Column | str


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def plain_decimal(c: ColumnOrName, precision: int = 18, scale: int = 2,
                  max_fraction_digits: int | None = None) -> Column:
    """Money text to a decimal: space-trimmed, optional minus, digits, optional point.

    Anything else (empty, ``N/A``, comma decimals, exponents) becomes NULL, never an
    error. ``max_fraction_digits`` limits the digits after the point (the typed
    master schema accepts at most two); without it, extra digits round.
    """
    text = F.trim(_col(c))
    fraction = "[0-9]*" if max_fraction_digits is None else f"[0-9]{{0,{max_fraction_digits}}}"
    pattern = rf"^-?[0-9]+(\.{fraction})?$"
    return F.when(text.rlike(pattern), text.try_cast(DecimalType(precision, scale)))


def strict_date(c: ColumnOrName, fmt: str = "yyyy-MM-dd") -> Column:
    """Text to DATE only when it is exactly ``yyyy-MM-dd`` and a real day, else NULL.

    Spark's plain cast accepts ``'2026'`` as 2026-01-01; this does not.
    """
    text = _col(c)
    return F.when(text.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), F.try_to_date(text, fmt))


def month_start(c: ColumnOrName) -> Column:
    """First day of the month of a date or timestamp, as a DATE."""
    return F.trunc(F.to_date(_col(c)), "month")


def yyyymmdd(c: ColumnOrName) -> Column:
    """A date as the integer ``yyyymmdd``."""
    d = _col(c)
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int")


def upper_trim(c: ColumnOrName) -> Column:
    """Upper-cased, space-trimmed text."""
    return F.upper(F.trim(_col(c)))


def clean_label(c: ColumnOrName, blanks: Sequence[str] = ("", "-"),
                default: str = "NO DEFINIDO") -> Column:
    """Trim and upper-case a label; NULL and blank tokens become ``default``."""
    v = upper_trim(c)
    return F.when(v.isNull() | v.isin(*blanks), F.lit(default)).otherwise(v)


def map_values(c: ColumnOrName, mapping: Mapping[str, str], default: str | None = None) -> Column:
    """Exact dictionary recode; unknown values and NULL get ``default``."""
    pairs = []
    for key, value in mapping.items():
        pairs += [F.lit(key), F.lit(value)]
    lookup = F.create_map(*pairs)
    return F.coalesce(F.try_element_at(lookup, _col(c)), F.lit(default))


def band(c: ColumnOrName, edges: Sequence[tuple[float, float, str]],
         default: str = "NO DEFINIDO") -> Column:
    """Label a number by inclusive ``(low, high, label)`` ranges; outside all ranges -> ``default``."""
    v = _col(c)
    expr = None
    for low, high, label in edges:
        cond = v.between(low, high)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(default)) if expr is not None else F.lit(default)


def flag_any(flags: Sequence[ColumnOrName]) -> Column:
    """1 when any 0/1 flag is 1; NULL flags count as 0."""
    return F.greatest(*[F.coalesce(_col(f), F.lit(0)) for f in flags], F.lit(0))


def flag_count(flags: Sequence[ColumnOrName]) -> Column:
    """How many 0/1 flags are set; NULL counts as 0."""
    total = F.lit(0)
    for f in flags:
        total = total + F.coalesce(_col(f), F.lit(0))
    return total


def safe_pct(part: ColumnOrName, whole: ColumnOrName, digits: int = 2) -> Column:
    """``100 * part / whole`` rounded half away from zero; NULL when ``whole`` is 0 or NULL."""
    p, w = _col(part).cast("double"), _col(whole).cast("double")
    return F.round(F.try_divide(p * 100.0, F.when(w != 0, w)), digits)


def person_hash(doc_type: ColumnOrName, doc_number: ColumnOrName) -> Column:
    """Unified person id: upper-case hex SHA-256 of type padded to 2 and number padded to 15.

    Both parts are space-trimmed first. A NULL part, an empty number or a number
    longer than 15 characters gives NULL: ``lpad`` would silently truncate it.
    """
    t, n = F.trim(_col(doc_type)), F.trim(_col(doc_number))
    ok = t.isNotNull() & n.isNotNull() & (F.length(n) > 0) & (F.length(n) <= 15)
    key = F.concat(F.lpad(t, 2, "0"), F.lpad(n, 15, "0"))
    return F.when(ok, F.upper(F.sha2(key, 256)))


def merchant_key(c: ColumnOrName) -> Column:
    """Normalised merchant key: upper case, only A-Z, Ñ and spaces, single spaces, trimmed."""
    v = F.regexp_replace(F.upper(_col(c)), "[^A-ZÑ ]", "")
    return F.trim(F.regexp_replace(v, " +", " "))
