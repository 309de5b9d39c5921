"""The monthly education attribute of known people, from the levels that they declared."""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.scalars import map_values, person_hash
from tessera.session import run_folder
from tessera.sources.sinks import latest_snapshot, replace_partitions, settle, write_table
from tessera.sources.tables import read_table

# Declared levels and their groups.
LEVELS = {
    "ANALFABETO/A": "Sin_educacion",
    "PRIMARIA COMPLETA": "Primaria",
    "SECUNDARIA COMPLETA": "Secundaria_c",
    "SUPERIOR COMPLETA": "Universitaria_c",
}
UNKNOWN = "Sin categoria"


def education_levels(reports: DataFrame, people: DataFrame, levels: Mapping[str, str] = LEVELS) -> DataFrame:
    """``id`` and ``education`` of each person in ``people``, from their latest report.

    Of reports at the same instant the greatest level text counts. Levels are compared as
    written; a missing one, or one that ``levels`` lacks, is ``Sin categoria``.
    """
    latest = reports.select(person_hash("doc_type", "doc_number").alias("id"), "reported_at", "education_level").filter(
        F.col("id").isNotNull()).groupBy("id").agg(F.max(F.struct("reported_at", "education_level")).alias("latest"))
    return latest.join(people.select("id"), "id", "left_semi").select(
        "id", map_values("latest.education_level", levels, UNKNOWN).alias("education"))


def check_levels(table: DataFrame, levels: Mapping[str, str]) -> None:
    """Raises ValueError for missing or unknown levels and repeated ids."""
    known = F.coalesce(F.col("education").isin(*levels.values(), UNKNOWN), F.lit(False))
    wrong = table.filter(~known).count()
    repeated = table.groupBy("id").count().filter("count > 1").count()
    if wrong or repeated:
        raise ValueError(f"{wrong} missing or unknown education levels, {repeated} repeated ids; nothing is published")


def education_attribute_run(spark: SparkSession, root: str, month: dt.date = dt.date(2026, 6, 1),
                            levels: Mapping[str, str] = LEVELS, path: str | None = None) -> DataFrame:
    """Builds, checks and publishes the education level of every known person who reported one in ``month``.

    Fails before any write if the month has no reports. Under ``path``, the table
    ``education`` holds a partition per month, of which only this one is replaced, and
    ``coverage`` the month's number of current people and the share with a level.
    """
    reports = read_table(spark, root, "education_reports").filter(F.col("report_month") == F.lit(month).cast("date"))
    if reports.isEmpty():
        raise ValueError(f"no education reports for {month:%Y-%m}; nothing is published")
    people = settle(latest_snapshot(read_table(spark, root, "party_identity"), "process_date").filter(
        "id is not null").select("id").distinct(), "people")
    table = settle(education_levels(reports, people, levels).select(
        F.lit(month).cast("date").alias("load_date"), "id", "education"), "education_levels")
    check_levels(table, levels)
    target = path or run_folder(spark, "education")
    replace_partitions(table, f"{target}/education", ["load_date"], big_partitions=True)
    with_level = F.count_if(F.col("education") != UNKNOWN)
    coverage = people.join(table, "id", "left").agg(
        F.count("*").alias("people"), F.try_divide(100.0 * with_level, F.count("*")).alias("with_level_pct"))
    write_table(coverage, f"{target}/coverage/load_date={month}")
    return table
