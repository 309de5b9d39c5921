"""Column expressions shared by the operators (all built-in Spark functions)."""

from tessera.functions.scalars import (
    band,
    clean_label,
    flag_any,
    flag_count,
    map_values,
    merchant_key,
    month_start,
    person_hash,
    plain_decimal,
    safe_pct,
    strict_date,
    upper_trim,
    yyyymmdd,
)

__all__ = [
    "band", "clean_label", "flag_any", "flag_count", "map_values", "merchant_key",
    "month_start", "person_hash", "plain_decimal", "safe_pct", "strict_date",
    "upper_trim", "yyyymmdd",
]
