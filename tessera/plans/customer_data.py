"""Person data jobs: identity, hashing, pseudonymisation, encryption, contacts, audiences, links, lineage."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.scalars import person_hash
from tessera.operators import consent as cons
from tessera.operators import graph
from tessera.operators import windows as win
from tessera.operators.privacy import decrypt_columns, encrypt_columns, pseudonymize
from tessera.operators.retail import sales_lines
from tessera.plans.consent_jobs import _full_events, full_grants
from tessera.plans.customer_features import value_tier_segmentation
from tessera.plans.retail_reports import _between
from tessera.sources.sinks import latest_snapshot, update_columns
from tessera.sources.tables import read_table

D = dt.date
MONEY = "decimal(18,2)"
# Trust order of contact sources: lower is more trusted.
SOURCE_PRIORITY = {"BANK_CRM": 1, "ECOMMERCE": 2, "STORE_FORM": 3, "CALL_CENTER": 4}
LINK_TYPES = ["CONYUGE", "PADRE_HIJO", "HERMANOS", "COMPANEROS_TRABAJO", "VECINOS", "OTRO"]


def latest_identity_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """Every identity row of the newest snapshot, unchanged."""
    return latest_snapshot(read_table(spark, root, "party_identity"), "process_date")


def person_hash_ids(spark: SparkSession, root: str) -> DataFrame:
    """Person hash per distinct (id, doc_type, doc_number), its validity and whether it equals the id."""
    p = read_table(spark, root, "person_profile").select("id", "doc_type", "doc_number").distinct()
    h = person_hash("doc_type", "doc_number")
    return p.select("id", "doc_type", "doc_number", h.alias("person_hash"),
                    h.isNotNull().alias("is_valid"), F.coalesce(h == F.col("id"), F.lit(False)).alias("matches_id"))


def current_identity(spark: SparkSession, root: str) -> DataFrame:
    ident = latest_snapshot(read_table(spark, root, "party_identity"), "process_date")
    return ident.filter(F.col("party_id").isNotNull() & F.col("id").isNotNull())


def pseudonymized_profiles(spark: SparkSession, root: str) -> DataFrame:
    """Profiles keyed by party id through the document hash; identifying columns removed."""
    profiles = read_table(spark, root, "person_profile")
    return pseudonymize(profiles, current_identity(spark, root),
                        [F.year("birth_date").cast("int").alias("birth_year"), "gender", "district", "updated_at"])


def encrypted_contacts(spark: SparkSession, root: str, keys: dict[str, bytes]) -> DataFrame:
    """Contact values encrypted with one AES-256-GCM key per contact type, bound to the person id.

    ``keys`` come from the caller's key service. The output carries the ciphertext and whether
    an authorised decryption gives the value back; the plain value is not returned.
    """
    contacts = read_table(spark, root, "contact_points").filter(F.col("id").isNotNull())
    enc = encrypt_columns(contacts, "contact_value", "contact_type", keys, "id", "contact_cipher")
    back = decrypt_columns(enc, "contact_cipher", "contact_type", keys, "id", "__plain")
    return back.select("id", "contact_type", "source", "updated_at", "contact_cipher",
                       F.coalesce(F.col("__plain") == F.col("contact_value"),
                                  F.col("contact_value").isNull()).alias("round_trip_ok"))


def best_contacts(contacts: DataFrame) -> DataFrame:
    """One contact per (id, type): most trusted source, then newest, then greatest value."""
    cand = contacts.filter(F.col("contact_value").isNotNull() & (~F.col("opt_out"))
                           & F.coalesce(F.col("is_valid"), F.lit(True)))
    prio = F.coalesce(F.try_element_at(F.create_map(*[F.lit(x) for kv in SOURCE_PRIORITY.items() for x in kv]),
                                       F.col("source")), F.lit(99))
    best = win.argmax(cand, ["id", "contact_type"], [-prio, F.col("updated_at"), F.col("contact_value")],
                      ["contact_value", "source", "updated_at"])
    value = F.trim(F.col("contact_value"))
    return best.select("id", "contact_type",
                       F.when(F.col("contact_type") == "EMAIL", F.lower(value)).otherwise(value).alias("contact_value"),
                       "source", "updated_at")


def best_contact_per_customer(spark: SparkSession, root: str) -> DataFrame:
    """One email and one phone per customer."""
    return best_contacts(read_table(spark, root, "contact_points"))


def profile_email_refresh(spark: SparkSession, root: str) -> DataFrame:
    """Profiles with the email overwritten from the newest valid, not opted-out email contact."""
    c = read_table(spark, root, "contact_points").filter(
        (F.col("contact_type") == "EMAIL") & F.coalesce(F.col("is_valid"), F.lit(False)) & (~F.col("opt_out"))
        & F.col("contact_value").isNotNull())
    newest = win.argmax(c, ["id"], [F.col("updated_at"), F.col("contact_value")], ["contact_value"])
    source = newest.select("id", F.lower(F.trim("contact_value")).alias("email"))
    profiles = read_table(spark, root, "person_profile")
    return update_columns(profiles, source, ["id"], ["email"], flag="email_updated")


def grant_holders(spark: SparkSession, root: str) -> DataFrame:
    """Ids whose current CP_2 decision is a grant in any company (distinct)."""
    status = cons.current_status(_full_events(spark, root))
    return status.filter(F.col("is_granted")).select("id").distinct()


def _sales_2026(spark: SparkSession, root: str, columns: list[str]) -> DataFrame:
    lines = sales_lines(read_table(spark, root, "retail_lines"), ["id", *columns])
    return lines.filter(F.col("id").isNotNull() & _between("transaction_date", D(2026, 1, 1), D(2026, 12, 31)))


def buyers_without_consent(spark: SparkSession, root: str) -> DataFrame:
    """2026 buyers with no grant row (absence tested against non-NULL grant ids only)."""
    buyers = _sales_2026(spark, root, []).groupBy("id").agg(F.sum("amount").cast(MONEY).alias("amount"))
    grants = full_grants(spark, root).select("id").filter(F.col("id").isNotNull())
    return buyers.join(grants, "id", "left_anti")


def consenting_buyers(spark: SparkSession, root: str) -> DataFrame:
    """2026 sales of customers whose current decision is a grant."""
    buyers = _sales_2026(spark, root, ["transaction_ticket"]).groupBy("id").agg(
        F.count(F.lit(1)).alias("lines"), F.count_distinct("transaction_ticket").alias("tickets"),
        F.sum("amount").cast(MONEY).alias("amount"))
    return buyers.join(grant_holders(spark, root), "id", "left_semi")


def marketing_audience(spark: SparkSession, root: str) -> DataFrame:
    """VIP and TOP customers holding a granted consent and a usable email."""
    tiers = value_tier_segmentation(spark, root).filter(F.col("tier").isin("CLIENTE VIP", "CLIENTE TOP"))
    emails = best_contact_per_customer(spark, root).filter(F.col("contact_type") == "EMAIL").select(
        "id", F.col("contact_value").alias("email"))
    out = tiers.select("id", "tier").join(grant_holders(spark, root), "id", "left_semi").join(emails, "id", "inner")
    return out.select("id", "tier", "email")


def link_profile(spark: SparkSession, root: str) -> DataFrame:
    """Linked people per person in either direction, counts by type, strongest strength, latest evidence."""
    out = graph.link_profile(read_table(spark, root, "link_pairs"), LINK_TYPES)
    return out.select("person", "neighbours", *[t.lower() for t in LINK_TYPES], "max_strength", "last_seen")


def lineage_reach(spark: SparkSession, root: str,
                  requests=(("raw_retail_feed", "downstream", 3), ("d_customer_mart", "upstream", None))) -> DataFrame:
    """Assets reachable up- or downstream of each requested start, with the shortest distance."""
    edges = read_table(spark, root, "lineage_edges").filter(F.col("edge_type") == "table")
    parts = []
    for start, direction, depth in requests:
        r = graph.reach(edges, start, direction, depth)
        parts.append(r.select(F.lit(start).alias("start_asset"), F.lit(direction).alias("direction"),
                              "asset", F.col("depth").cast("int").alias("depth")))
    return win.union_all(parts)


def identity_key_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Share of distinct retail customer ids per company found in the current identity map."""
    lines = read_table(spark, root, "retail_lines").select("itc_company_id", "id")
    current = latest_snapshot(read_table(spark, root, "party_identity").select("process_date", "id"),
                              "process_date").filter(F.col("id").isNotNull()).select("id").distinct()
    ids = lines.select("itc_company_id", "id").distinct()
    matched = ids.join(current.withColumn("__hit", F.lit(1)), "id", "left")
    out = matched.groupBy("itc_company_id").agg(
        F.count("id").alias("ids"), F.count(F.when(F.col("id").isNotNull(), F.col("__hit"))).alias("matched"))
    return out.select("itc_company_id", "ids", "matched",
                      F.round(F.try_divide(F.col("matched").cast("double") * 100,
                                           F.when(F.col("ids") > 0, F.col("ids")).cast("double")), 2)
                      .alias("coverage_pct"))
