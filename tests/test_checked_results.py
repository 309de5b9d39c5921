"""Result validation, quarantine and the customer mart on small hand-built or given tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from tessera.plans import customer_attributes, customer_data, customer_mart, quality_profiles


def test_validation_notices_a_company_or_month_that_is_absent_everywhere(spark, small_root):
    def statuses(**requested) -> dict[str, str]:
        rows = quality_profiles.validate_monthly_sales(spark, small_root, **requested).collect()
        return {r.check: r.status for r in rows}

    complete = statuses()
    assert (complete["periods_present"], complete["dimensions_present"]) == ("PASS", "PASS")
    companies = [*quality_profiles.RETAIL_COMPANIES, "no such company"]
    assert statuses(companies=companies)["dimensions_present"] == "WARN"
    months = [dt.date(2024, 6, 1), *quality_profiles.SALES_MONTHS]
    assert statuses(months=months)["periods_present"] == "WARN"


def test_quarantine_holds_the_failing_lines(spark, odd_root, tmp_path):
    path = str(tmp_path / "quarantine")
    counts = quality_profiles.dq_rule_violations(spark, odd_root, path)
    rows = spark.read.parquet(path)
    lines = spark.read.parquet(f"{odd_root}/retail_lines.parquet")
    assert rows.columns == [*lines.columns, "dq_config_id"]
    assert rows.count() == counts.agg(F.sum("occurrences")).first()[0] > 0
    assert rows.drop("dq_config_id").distinct().exceptAll(lines.distinct()).isEmpty()
    assert rows.filter("dq_config_id = 'DQ-RTL-001' and id is not null").isEmpty()


def test_contacts_decrypt_with_the_callers_keys(spark, small_root):
    keys = {"EMAIL": b"e" * 32, "PHONE": b"p" * 32}
    contacts = customer_data.encrypted_contacts(spark, small_root, keys)
    assert contacts.filter("not round_trip_ok").isEmpty()
    assert not contacts.filter("contact_cipher is not null").isEmpty()


def test_the_mart_agrees_with_the_jobs_it_combines(spark, small_root):
    mart = customer_mart.customer_mart_build(spark, small_root)
    assert mart.count() == mart.select("id").distinct().count() > 0
    history = customer_attributes.channel_segment_history(spark, small_root)
    months = [c for c in history.columns if c != "id"]
    both = mart.select("id", *months).join(history.select("id", *[F.col(c).alias(f"h_{c}") for c in months]), "id")
    differs = F.lit(False)
    for c in months:
        differs = differs | (F.col(c) != F.col(f"h_{c}"))
    assert both.count() > 0 and both.filter(differs).isEmpty()
    spent = mart.select("id", "amount_12m", F.inline("categories")).groupBy("id", "amount_12m").agg(
        F.coalesce(F.sum("amount"), F.lit(0)).alias("total"))
    assert spent.count() > 0 and spent.filter("total <> amount_12m").isEmpty()
