"""People linked to each other: pairs with the profile of both, and family units."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators.features import MONEY
from tessera.operators.graph import STRENGTH_ORDER, connected_components
from tessera.operators.persons import demographics
from tessera.operators.retail import sales_lines
from tessera.operators.windows import argmax
from tessera.sources.tables import read_table

FAMILY_TYPES = ("CONYUGE", "PADRE_HIJO", "HERMANOS")
FAMILY_STRENGTHS = ("MEDIO", "ALTA")


def party_persons(identity: DataFrame) -> DataFrame:
    """The person id of each party: newest snapshot, ties to the greatest load date and id."""
    known = identity.filter(F.col("party_id").isNotNull() & F.col("id").isNotNull())
    return argmax(known, ["party_id"], [F.col("process_date"), F.col("load_date"), F.col("id")], ["id"])


def linked_pair_profiles(spark: SparkSession, root: str, on: dt.date = dt.date(2026, 6, 30)) -> DataFrame:
    """Linked pairs with relation, strongest strength, latest evidence, and age, gender and district of both.

    The order of a pair is kept: in a parent-child link the first person is the parent.
    """
    order = F.array(*[F.lit(s) for s in STRENGTH_ORDER])
    links = read_table(spark, root, "link_pairs").filter("persona_1 <> persona_2")
    out = links.groupBy("persona_1", "persona_2", "relation_type").agg(
        F.max_by("strength", F.array_position(order, F.col("strength"))).alias("strength"),
        F.max("last_seen").alias("last_seen"))
    people = demographics(read_table(spark, root, "person_profile"), on)
    parties = party_persons(read_table(spark, root, "party_identity")).join(people, "id", "left")
    for n in (1, 2):
        out = out.join(parties.select(
            F.col("party_id").alias(f"persona_{n}"), F.col("id").alias(f"id_{n}"), F.col("age").alias(f"age_{n}"),
            F.col("gender_std").alias(f"gender_{n}"), F.col("district_std").alias(f"district_{n}")),
            f"persona_{n}", "left")
    return out.select("persona_1", "persona_2", "relation_type", "strength", "last_seen",
                      *[f"{c}_{n}" for n in (1, 2) for c in ("id", "age", "gender", "district")])


def family_units(spark: SparkSession, root: str, first: dt.date = dt.date(2025, 7, 1),
                 last: dt.date = dt.date(2026, 6, 30)) -> DataFrame:
    """Families joined by any chain of family links, with their members, buyers and spend."""
    links = read_table(spark, root, "link_pairs").filter(
        F.col("relation_type").isin(*FAMILY_TYPES) & F.col("strength").isin(*FAMILY_STRENGTHS)
        & (F.col("persona_1") != F.col("persona_2")))
    members = connected_components(links, "persona_1", "persona_2").select(
        F.col("component").alias("unit_id"), F.col("id").alias("party_id"))
    units = members.groupBy("unit_id").agg(F.array_sort(F.collect_list("party_id")).alias("members"))
    spend = sales_lines(read_table(spark, root, "retail_lines"), ["id"]).filter(
        F.col("id").isNotNull() & F.col("transaction_date").between(F.lit(first), F.lit(last))).groupBy("id").agg(
        F.sum("amount").alias("amount"))
    persons = party_persons(read_table(spark, root, "party_identity"))
    bought = members.join(persons, "party_id").select("unit_id", "id").distinct().join(spend, "id").groupBy(
        "unit_id").agg(F.count(F.lit(1)).alias("buyers"), F.sum("amount").alias("amount"))
    return units.join(bought, "unit_id", "left").select(
        "unit_id", "members", F.size("members").cast("bigint").alias("size"),
        F.coalesce("buyers", F.lit(0)).cast("bigint").alias("buyers"),
        F.coalesce("amount", F.lit(0)).cast(MONEY).alias("amount"))
