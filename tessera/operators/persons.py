"""Person dimension: newest profile per person, ages, bands and contact flags."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.functions.scalars import band, clean_label, upper_trim
from tessera.operators.clean import dedup_latest

AGE_BANDS = [(18, 25, "18-25"), (26, 35, "26-35"), (36, 45, "36-45"),
             (46, 55, "46-55"), (56, 65, "56-65"), (66, 80, "66-80")]
UNDEFINED = "NO DEFINIDO"


def latest_profiles(profiles: DataFrame) -> DataFrame:
    """One profile per id: latest ``updated_at``, ties to the greatest (doc_number, email)."""
    return dedup_latest(profiles, ["id"], ["updated_at", "doc_number", "email"])


def whole_years(birth: Column | str, on: dt.date) -> Column:
    """Completed years from ``birth`` to ``on`` (NULL when birth is NULL)."""
    b = F.col(birth) if isinstance(birth, str) else birth
    before_birthday = (F.month(b) > on.month) | ((F.month(b) == on.month) & (F.dayofmonth(b) > on.day))
    return (F.lit(on.year) - F.year(b) - F.when(before_birthday, 1).otherwise(0)).cast("int")


def demographics(profiles: DataFrame, on: dt.date) -> DataFrame:
    """Conformed person rows: age and band, standard gender and district, contact flags."""
    p = latest_profiles(profiles)
    age = whole_years("birth_date", on)
    gender = upper_trim("gender")

    def present(c: str) -> Column:
        return F.when(F.col(c).isNotNull() & (F.trim(F.col(c)) != ""), 1).otherwise(0)

    out = p.select(
        "id", "doc_type", age.alias("age"),
        band(age, AGE_BANDS, UNDEFINED).alias("age_band"),
        F.when(gender.isin("F", "M"), gender).otherwise(F.lit(UNDEFINED)).alias("gender_std"),
        clean_label("district", ("", "-"), UNDEFINED).alias("district_std"),
        present("email").cast("int").alias("has_email"),
        present("phone").cast("int").alias("has_phone"))
    flags = (F.col("has_email") + F.col("has_phone")).cast("int")
    return out.withColumns({"contact_flags": flags,
                            "any_contact": F.when(flags > 0, 1).otherwise(0).cast("int")})
