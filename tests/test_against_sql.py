"""Each job with reference SQL must return exactly the rows the SQL returns in DuckDB."""

from __future__ import annotations

import pytest

from tessera.plans import customer_data as cd
from tessera.plans import customer_data_sql as cds
from tessera.plans import cards_products as cp
from tessera.plans import customer_features as cf
from tessera.plans import customer_features_sql as cfs
from tessera.plans import retail_loads as rl
from tessera.plans import retail_loads_sql as rls
from tessera.plans import retail_reports as rr
from tessera.plans import retail_reports_sql as rrs
from tessera.plans import quality_profiles as qp
from tessera.plans import quality_profiles_sql as qps
from tessera.plans import cards_products_sql as cps
from tessera.plans import consent_jobs as cj
from tessera.plans import catalogue_jobs as ct
from tessera.plans import catalogue_jobs_sql as cts
from tessera.plans import education as ed
from tessera.plans import education_sql as eds
from tessera.operators.aggregates import unnest_detail

from tests.conftest import assert_same_rows, duck

CASES = [
    (ct.coupon_labelling, cts.COUPON_LABELLING),
    (ct.payroll_prospects, cts.PAYROLL_PROSPECTS),
    (ct.coupon_campaign_alerts, cts.COUPON_CAMPAIGN_ALERTS),
    (rr.category_acquisition, rrs.CATEGORY_ACQUISITION),
    (ed.education_attribute_run, eds.EDUCATION_ATTRIBUTE),
    (rr.monthly_company_sales, rrs.MONTHLY_COMPANY_SALES),
    (rr.net_tickets, rrs.NET_TICKETS),
    (rr.sales_period_compare, rrs.SALES_PERIOD_COMPARE),
    (rr.trailing_totals, rrs.TRAILING_TOTALS),
    (rr.ytd_compare, rrs.YTD_COMPARE),
    (rr.sales_trend_summary, rrs.SALES_TREND_SUMMARY),
    (rr.store_rank_within_company, rrs.STORE_RANK_WITHIN_COMPANY),
    (rr.top_stores, rrs.TOP_STORES),
    (rr.running_monthly_sales, rrs.RUNNING_MONTHLY_SALES),
    (rr.sales_rollup_report, rrs.SALES_ROLLUP_REPORT),
    (rr.company_overlap_report, rrs.COMPANY_OVERLAP_REPORT),
    (rr.category_share_with_tail, rrs.CATEGORY_SHARE_WITH_TAIL),
    (rr.dashboard_kpis, rrs.DASHBOARD_KPIS),
    (qp.profile_volume, qps.PROFILE_VOLUME),
    (qp.profile_columns, qps.PROFILE_COLUMNS),
    (qp.dq_rule_violations, qps.DQ_RULE_VIOLATIONS),
    (rl.shared_period_export, rls.SHARED_PERIOD_EXPORT),
    (cd.marketing_audience, cds.MARKETING_AUDIENCE),
    (cf.dashboard_category_spend, rrs.DASHBOARD_CATEGORY_SPEND),
    (cd.buyers_without_consent, cds.BUYERS_WITHOUT_CONSENT),
    (cd.consenting_buyers, cds.CONSENTING_BUYERS),
    (cp.product_change_detection, cps.PRODUCT_CHANGE_DETECTION),
    (cp.product_current_upsert, cps.PRODUCT_CURRENT_UPSERT),
    (rl.retail_range_extract, rls.RETAIL_RANGE_EXTRACT),
    (cf.customer_recency, cfs.CUSTOMER_RECENCY),
    (cf.channel_segment, cfs.CHANNEL_SEGMENT),
    (cf.consecutive_month_buyers, cfs.CONSECUTIVE_MONTH_BUYERS),
    (cf.value_tier_segmentation, cfs.VALUE_TIER_SEGMENTATION),
    (cf.customer_spend_mix, cfs.CUSTOMER_SPEND_MIX),
    (cf.purchase_gaps, cfs.PURCHASE_GAPS),
    (cf.favorite_store_and_day, cfs.FAVORITE_STORE_AND_DAY),
    (cf.customer_feature_snapshots, cfs.CUSTOMER_FEATURE_SNAPSHOTS),
    (cf.person_demographics, cfs.PERSON_DEMOGRAPHICS),
    (cf.birth_cohort_bands, cfs.BIRTH_COHORT_BANDS),
    (cd.identity_key_coverage, cds.IDENTITY_KEY_COVERAGE),
    (cf.browse_intent_flags, cfs.BROWSE_INTENT_FLAGS),
    (cf.share_of_wallet, cfs.SHARE_OF_WALLET),
    (cd.latest_identity_snapshot, cds.LATEST_IDENTITY_SNAPSHOT),
    (cd.person_hash_ids, cds.PERSON_HASH_IDS),
    (cd.best_contact_per_customer, cds.BEST_CONTACT_PER_CUSTOMER),
    (cd.link_profile, cds.LINK_PROFILE),
    (cd.lineage_reach, cds.LINEAGE_REACH),
    (cp.merchant_canonical_names, cds.MERCHANT_CANONICAL_NAMES),
    (cp.payroll_employer_match, cds.PAYROLL_EMPLOYER_MATCH),
    (cp.merchant_label_match, cds.MERCHANT_LABEL_MATCH),
    (rr.adaptive_yoy, rrs.ADAPTIVE_YOY),
    (rr.multi_company_customers, rrs.MULTI_COMPANY_CUSTOMERS),
    (rr.category_hierarchy_report, rrs.CATEGORY_HIERARCHY_REPORT),
    (rr.history_series, rrs.PURCHASE_HISTORY_SERIES),
    (cf.top_categories_per_customer, rrs.TOP_CATEGORIES_PER_CUSTOMER),
    (qp.profile_categories, rrs.PROFILE_CATEGORIES),
    (cf.dashboard_age_distribution, rrs.DASHBOARD_AGE_DISTRIBUTION),
    (cf.value_tiers_by_month, cfs.VALUE_TIERS_BY_MONTH),
    (cf.monthly_retail_features, cfs.MONTHLY_RETAIL_FEATURES),
    (cf.attribute_pivot, cfs.ATTRIBUTE_PIVOT),
    (cd.pseudonymized_profiles, cds.PSEUDONYMIZED_PROFILES),
    (cd.profile_email_refresh, cds.PROFILE_EMAIL_REFRESH),
    (cj.landing_file_inventory, cds.LANDING_FILE_INVENTORY),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_small_tables(spark, small_root, job, sql):
    assert_same_rows(job(spark, small_root), duck(small_root), sql)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_odd_tables(spark, odd_root, job, sql):
    assert_same_rows(job(spark, odd_root), duck(odd_root), sql)


def test_nested_category_spend_unpacks_to_sql_rows(spark, small_root):
    nested = rr.nested_category_spend(spark, small_root)
    flat = unnest_detail(nested, "categories", ["id"])
    assert_same_rows(flat, duck(small_root), rrs.NESTED_CATEGORY_SPEND_TOTALS)
    bad = nested.filter("array_sort(transform(categories, c -> c.category)) != transform(categories, c -> c.category)")
    assert bad.count() == 0


def test_product_versions_match_sql_apart_from_the_hash(spark, small_root):
    versions = cp.product_master_versions(spark, small_root)
    cols = [c for c in versions.columns if c != "change_hash"]
    assert_same_rows(versions, duck(small_root), cps.PRODUCT_MASTER_VERSIONS, cols)


def test_typed_lines_and_quality_scores_match_sql(spark, small_root):
    from tessera.plans.retail_loads_sql import RETAIL_LINES_TYPED

    typed = rl.retail_lines_typed(spark, small_root)
    assert_same_rows(typed, duck(small_root), RETAIL_LINES_TYPED, [c for c in typed.columns if c != "load_date"])
    scores = qp.retail_quality_scores(spark, small_root)
    cols = [c for c in scores.columns if c not in ("dq_control_id", "execution_date")]
    assert_same_rows(scores, duck(small_root), qps.RETAIL_QUALITY_SCORES, cols)
