"""Consent pipeline: event rows, load laws, grant refresh and current status."""

from __future__ import annotations

import datetime as dt
import os
import uuid

import pytest
from pyspark.sql import functions as F

from tessera.operators import consent as cons
from tessera.plans import consent_jobs as cj
from tessera.plans.consent_jobs_sql import CONSENT_EVENTS, CONSENT_GRANT_HISTORY, CURRENT_CONSENT_STATUS
from tessera.session import run_folder
from tessera.sources.tables import read_table

from tests.conftest import assert_same_rows, data_root, duck, rows_of_spark

RUN_COLUMNS = ("load_date", "creation_user")


def _stable(df):
    return [c for c in df.columns if c not in RUN_COLUMNS]


def test_backfill_rows_match_sql(spark, small_root):
    events = cj.consent_backfill(spark, small_root)
    assert_same_rows(events, duck(small_root), CONSENT_EVENTS, _stable(events))


def test_backfill_rows_match_sql_on_odd_tables(spark, odd_root):
    events = cj.consent_backfill(spark, odd_root)
    assert_same_rows(events, duck(odd_root), CONSENT_EVENTS, _stable(events))


def test_current_status_matches_sql(spark, small_root):
    assert_same_rows(cj.current_consent_status(spark, small_root), duck(small_root), CURRENT_CONSENT_STATUS)


def test_day_by_day_equals_backfill_and_reruns_change_nothing(spark, small_root):
    landing = read_table(spark, small_root, "consent_landing")
    identity = read_table(spark, small_root, "party_identity")
    days = sorted({r[0] for r in landing.select(cons.file_date("file_name")).distinct().collect()})
    days = [d for d in days if dt.date(2026, 3, 1) <= d <= dt.date(2026, 3, 20)]
    one_by_one = run_folder(spark, "test_events")
    for d in days:
        cj.load_day(spark, landing, identity, d, one_by_one)
    whole = run_folder(spark, "test_events")
    cj.backfill(spark, landing, identity, days[0], days[-1], whole)
    a = cons.read_events(spark, one_by_one)
    b = cons.read_events(spark, whole)
    assert rows_of_spark(a, _stable(a)) == rows_of_spark(b, _stable(b))
    before = rows_of_spark(a, _stable(a))
    # Replaying an older sub-range, or one day twice, leaves the table as it was.
    cj.backfill(spark, landing, identity, days[0], days[len(days) // 2], one_by_one)
    cj.load_day(spark, landing, identity, days[1], one_by_one)
    after = cons.read_events(spark, one_by_one)
    assert rows_of_spark(after, _stable(after)) == before


def test_missing_day_fails_before_writing(spark, small_root):
    landing = read_table(spark, small_root, "consent_landing")
    identity = read_table(spark, small_root, "party_identity")
    path = run_folder(spark, "test_events")
    with pytest.raises(ValueError):
        cj.load_day(spark, landing, identity, dt.date(2030, 1, 1), path)
    assert cons.read_events(spark, path).count() == 0


def _event(party, company, purpose, decision, day="2026-03-30", txn=None):
    return (None, company, "X", "01", "BANCA", txn or f"T-{party}", party, f"ID-{party}", purpose, "DL", "01",
            None, None, decision, dt.date.fromisoformat(day), "S", "LPDP", None, "u", None, None, None,
            dt.date.fromisoformat(day))


def _events_frame(spark, rows):
    return spark.createDataFrame(rows, cons.STORED_EVENT_SCHEMA)


def test_grant_refresh_replaces_scope_and_empties_stale_partitions(spark):
    # Made-up parties for the test: two grants, one rejection, one other purpose.
    events = _events_frame(spark, [
        _event("PARTY-001", "015", "CP_2", "otorgado"),
        _event("PARTY-002", "1015", "CP_2", "otorgado"),
        _event("PARTY-003", "015", "CP_2", "rechazado"),
        _event("PARTY-004", "015", "CP_1", "otorgado"),
        _event("PARTY-005", "015", "CP_2", "otorgado", day="2026-03-29"),
        _event("PARTY-006", "015", "CP_1", "otorgado", day="2026-03-28"),
    ])
    stale = _events_frame(spark, [_event("PARTY-OLD", "015", "CP_2", "otorgado"),
                                  _event("PARTY-OLD", "015", "CP_2", "otorgado", day="2026-03-28")])
    events_path, path = run_folder(spark, "test_events"), run_folder(spark, "test_grants")
    cons.apply_batches(spark, stale, events_path)
    cons.refresh_grants(spark, events_path, path, [("015", dt.date(2026, 3, 30)), ("015", dt.date(2026, 3, 28))])
    assert cons.read_grants(spark, path).count() == 2
    report = cons.apply_batches(spark, events, events_path)
    # The scope lists partitions as often as the day's events do: grants must not repeat.
    scope = [tuple(r) for r in events.select(*cons.PARTITION).collect()]
    grant_report = cons.refresh_grants(spark, events_path, path, scope)
    grants = cons.read_grants(spark, path)
    ids = sorted(r["id"] for r in grants.collect())
    assert ids == ["ID-PARTY-001", "ID-PARTY-002", "ID-PARTY-005"]
    assert report.rows_written == 6 and grant_report.rows_written == 3
    assert grant_report.partitions_emptied == 1
    assert grants.filter(F.col("approval_channel_name").isNotNull()).count() == 0


def test_current_status_lets_a_later_rejection_withdraw_a_grant(spark):
    events = _events_frame(spark, [
        _event("P1", "015", "CP_2", "otorgado", "2026-03-01", "T1"),
        _event("P1", "015", "CP_2", "rechazado", "2026-03-05", "T2"),
        _event("P2", "015", "CP_2", "otorgado", "2026-03-01", "T3"),
        _event("P2", "1015", "CP_2", "rechazado", "2026-03-09", "T4"),
    ]).select(*cons.EVENT_COLUMNS)
    status = {(r["id"], r["itc_company_id"]): (r["is_granted"], r["events"]) for r in
              cons.current_status(events).collect()}
    assert status == {("ID-P1", "015"): (False, 2), ("ID-P2", "015"): (True, 1), ("ID-P2", "1015"): (False, 1)}
    grants = {r["id"] for r in cons.granted(events).collect()}
    assert grants == {"ID-P1", "ID-P2"}


def test_null_event_dates_replace_rather_than_duplicate(spark):
    rows = [_event("P9", "015", "CP_2", "otorgado")]
    rows[0] = rows[0][:14] + (None,) + rows[0][15:]
    batch = _events_frame(spark, rows)
    path = run_folder(spark, f"test_events_{uuid.uuid4().hex[:6]}")
    cons.apply_batches(spark, batch, path)
    cons.apply_batches(spark, batch, path)
    assert cons.read_events(spark, path).count() == 1


def test_load_audit_adds_up_to_the_backfill(spark, small_root):
    audit = cj.consent_load_audit(spark, small_root)
    totals = audit.agg(F.sum("rows_read"), F.sum("rows_stored")).first()
    assert totals[0] == read_table(spark, small_root, "consent_landing").count()
    assert totals[1] == cj.consent_backfill(spark, small_root).count()
    landing = read_table(spark, small_root, "consent_landing")
    identity = read_table(spark, small_root, "party_identity")
    day = audit.filter(F.col("rows_kept") > 0).orderBy("file_date").first()["file_date"]
    _, report = cj.load_day(spark, landing, identity, day, run_folder(spark, "test_events"))
    assert audit.filter(F.col("file_date") == F.lit(day).cast("date")).first()["rows_kept"] == report.rows_read


def test_event_quality_matches_sql(spark, small_root):
    from tessera.plans.consent_jobs_sql import CONSENT_EVENT_QUALITY

    res = cj.consent_event_quality(spark, small_root)
    cols = [c for c in res.columns if c not in ("dq_control_id", "execution_date")]
    assert_same_rows(res, duck(small_root), CONSENT_EVENT_QUALITY, cols)


def test_flag_event_rows_match_sql(spark, odd_root):
    from tessera.plans.consent_jobs_sql import FLAG_EVENT_ROWS

    flagged = cj.flag_event_rows(spark, odd_root)
    assert_same_rows(flagged, duck(odd_root), FLAG_EVENT_ROWS, _stable(flagged))


@pytest.mark.parametrize("root_fixture", ["small_root", "odd_root"])
def test_gate_and_grants_match_sql(spark, request, root_fixture):
    from tessera.plans.consent_jobs_sql import CONSENT_INTEGRITY_GATE, GRANTED_CONSENTS

    root = request.getfixturevalue(root_fixture)
    assert_same_rows(cj.consent_integrity_gate(spark, root), duck(root), CONSENT_INTEGRITY_GATE)
    grants = cj.granted_consents(spark, root)
    assert_same_rows(grants, duck(root), GRANTED_CONSENTS, _stable(grants))


def test_daily_load_matches_sql(spark):
    from tessera.plans.consent_jobs_sql import DAILY_CONSENT_LOAD

    root = os.path.join(data_root(), "sf0.01")
    day = cj.daily_consent_load(spark, root)
    assert_same_rows(day, duck(root), DAILY_CONSENT_LOAD, _stable(day))


def test_grant_history_matches_sql(spark, small_root, odd_root):
    for root in (small_root, odd_root):
        assert_same_rows(cj.consent_grant_history(spark, root), duck(root), CONSENT_GRANT_HISTORY)


def test_grant_periods_of_one_person(spark):
    """Made-up events: two grants and a withdrawal, a second withdrawal, then an open grant."""
    day = dt.date
    events = [("t1", "rechazado", day(2026, 1, 1), day(2026, 1, 2)), ("t2", "otorgado", day(2026, 1, 5), day(2026, 1, 6)),
              ("t3", "otorgado", day(2026, 1, 7), day(2026, 1, 8)), ("t4", "otorgado", day(2026, 1, 15), day(2026, 1, 16)),
              ("t4", "revocado", day(2026, 1, 15), day(2026, 1, 17)), ("t5", "rechazado", day(2026, 1, 20), day(2026, 1, 21)),
              ("t6", "other", day(2026, 1, 21), day(2026, 1, 22)), ("t7", "otorgado", day(2026, 6, 20), day(2026, 6, 21))]
    batches = spark.createDataFrame([("c", "p", "015", "CP_2", *e) for e in events], (
        "customer_id string, id string, itc_company_id string, conset_id string, conset_transaction_id string, "
        f"consent_type string, consent_date date, {cons.FILE_DATE} date"))
    got = cons.grant_periods(batches, day(2026, 6, 30)).orderBy("period").collect()
    assert [tuple(r)[2:] for r in got] == [(1, day(2026, 1, 5), day(2026, 1, 15), 2, 10), (2, day(2026, 6, 20), None, 1, 10)]


def test_load_report_is_stored_once_per_day(spark, odd_root):
    day = cj.landing_file_inventory(spark, odd_root).orderBy(F.desc("rows")).first().file_date
    events, reports = run_folder(spark, "consent_events"), run_folder(spark, "consent_reports")
    for _ in range(2):
        stored = cj.daily_consent_load(spark, odd_root, day, events_path=events, reports_path=reports)
    report = spark.read.parquet(reports).collect()
    assert len(report) == 1 and report[0].rows_read >= report[0].rows_written == stored.count() > 0
