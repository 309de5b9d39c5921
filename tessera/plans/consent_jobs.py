"""Consent jobs: daily load, backfill, grants, current status, gate, quality and the daily run.

Every job reads the parsed landing rows (``consent_landing``: one row per landed
line with its ``file_name``) and the identity snapshots (``party_identity``) from
``root``, and writes its tables into a fresh folder of the shared workspace
(``spark.checkpoint.dir``) unless a path is given.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import consent as cons
from tessera.operators import quality as dq
from tessera.operators.joins import attach_as_of
from tessera.plans.customer_features import value_tiers_by_month
from tessera.session import apply_job_conf, run_folder
from tessera.sources.landing import landing_rows_of_day
from tessera.sources.sinks import partition_keys
from tessera.sources.tables import read_table

D = dt.date
FIRST_FILE, LAST_FILE = D(2026, 1, 2), D(2026, 6, 30)
RUN_DATE = D(2026, 6, 30)


def _landing(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "consent_landing")


def _identity(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "party_identity")


@dataclass
class LoadReport:
    """Rows of the day's batch and rows stored in the event table."""

    rows_read: int
    rows_written: int


def load_day(spark: SparkSession, landing: DataFrame, identity: DataFrame, day: dt.date,
             events_path: str, checked: bool = False) -> tuple[list[tuple], LoadReport]:
    """Load one file date into the event table; fails before writing when the day has no rows.

    ``checked`` skips the emptiness check when a gate has just counted the day's rows.
    """
    apply_job_conf(spark)
    rows = landing_rows_of_day(landing, day)
    if not checked:
        dq.require_rows(rows, f"landing folder {day:%Y%m%d}")
    batch = cons.consent_batches(rows, identity)
    report = cons.apply_batches(spark, batch, events_path)
    return report.touched, LoadReport(report.rows_read, report.rows_written)


def store_load_report(spark: SparkSession, report: LoadReport, day: dt.date, path: str) -> None:
    """Keeps one row per loaded file date under ``path``; loading a day again replaces its row."""
    row = spark.createDataFrame([(day, report.rows_read, report.rows_written)],
                                "file_date date, rows_read bigint, rows_written bigint")
    row.withColumn("reported_at", F.current_timestamp()).write.mode("overwrite").parquet(f"{path}/day={day}")


def daily_consent_load(spark: SparkSession, root: str, day: dt.date = D(2026, 3, 15),
                       events_path: str | None = None, reports_path: str | None = None) -> DataFrame:
    """One day's consent file into the event table; returns the rows stored for that day.

    The numbers of rows read and written are stored in the table of load reports.
    """
    path = events_path or run_folder(spark, "consent_events")
    _, report = load_day(spark, _landing(spark, root), _identity(spark, root), day, path)
    store_load_report(spark, report, day, reports_path or run_folder(spark, "consent_load_reports"))
    stored = cons.read_partitioned(spark, path, cons.STORED_EVENT_SCHEMA)
    return stored.filter(F.col(cons.FILE_DATE) == F.lit(day).cast("date")).select(*cons.EVENT_COLUMNS)


def backfill(spark: SparkSession, landing: DataFrame, identity: DataFrame, start: dt.date, end: dt.date,
             events_path: str) -> DataFrame:
    """Load an inclusive range of file dates as if each day were loaded in ascending order.

    All days' batches are built in one pass; for each (company, event date) the
    newest file holding it wins. Days without files are simply absent.
    """
    apply_job_conf(spark)
    rows = landing.filter(cons.file_dates_between(start, end))
    batches = cons.consent_batches(rows, identity)
    cons.apply_batches(spark, batches, events_path)
    return cons.read_events(spark, events_path)


def consent_backfill(spark: SparkSession, root: str, start: dt.date = FIRST_FILE, end: dt.date = LAST_FILE,
                     events_path: str | None = None) -> DataFrame:
    """The event table after loading every file date of the range."""
    path = events_path or run_folder(spark, "consent_events")
    return backfill(spark, _landing(spark, root), _identity(spark, root), start, end, path)


def backfilled_events(landing: DataFrame, identity: DataFrame, start: dt.date = FIRST_FILE,
                      end: dt.date = LAST_FILE) -> DataFrame:
    """The rows a backfill of the range stores, as a plan (nothing written).

    Jobs that only read the event table's content use this: the same rows as the
    stored table, without paying for a partitioned write.
    """
    rows = landing.filter(cons.file_dates_between(start, end))
    return cons.latest_file_wins(cons.consent_batches(rows, identity)).select(*cons.EVENT_COLUMNS)


def _full_events(spark: SparkSession, root: str) -> DataFrame:
    return backfilled_events(_landing(spark, root), _identity(spark, root))


def full_grants(spark: SparkSession, root: str) -> DataFrame:
    """Grant rows of the whole event table, as a plan."""
    return cons.granted(_full_events(spark, root))


def granted_consents(spark: SparkSession, root: str, grants_path: str | None = None) -> DataFrame:
    """The granted-consent table derived from the whole event table."""
    events_path = run_folder(spark, "consent_events")
    backfill(spark, _landing(spark, root), _identity(spark, root), FIRST_FILE, LAST_FILE, events_path)
    path = grants_path or run_folder(spark, "granted_consents")
    scope = partition_keys(cons.read_partitioned(spark, events_path, cons.STORED_EVENT_SCHEMA), cons.PARTITION)
    cons.refresh_grants(spark, events_path, path, scope)
    return cons.read_grants(spark, path)


def current_consent_status(spark: SparkSession, root: str) -> DataFrame:
    """Each person's last CP_2 decision per company."""
    return cons.current_status(_full_events(spark, root))


def consent_grant_history(spark: SparkSession, root: str, as_of: dt.date = RUN_DATE) -> DataFrame:
    """Periods in which each person's CP_2 consent was held, to audit how long it was.

    Read from the files of all dates, so events that later files push out of the event table count.
    """
    return cons.grant_periods(cons.consent_batches(_landing(spark, root), _identity(spark, root)), as_of)


def consent_integrity_gate(spark: SparkSession, root: str, day: dt.date = D(2026, 3, 15)) -> DataFrame:
    """The five gate checks of one day's consent sources."""
    landing = landing_rows_of_day(_landing(spark, root), day)
    return dq.integrity_gate(landing, _identity(spark, root)).rows


def consent_event_quality(spark: SparkSession, root: str, process_date: dt.date = RUN_DATE,
                          results_path: str | None = None) -> DataFrame:
    """Quality scores of the event table against its active rules, appended to the results table."""
    rules = dq.load_rules(read_table(spark, root, "dq_rules"), "consent_events")
    return dq.append_results(dq.dq_score(_full_events(spark, root), rules, process_date),
                             results_path or run_folder(spark, "dq_results"))


def granted_consent_quality(spark: SparkSession, root: str, process_date: dt.date = RUN_DATE,
                            results_path: str | None = None) -> DataFrame:
    """Quality scores of the grant table against its active rules, appended to the results table."""
    rules = dq.load_rules(read_table(spark, root, "dq_rules"), "granted_consents")
    return dq.append_results(dq.dq_score(full_grants(spark, root), rules, process_date, run_date=process_date),
                             results_path or run_folder(spark, "dq_results"))


def quality_failure_summary(spark: SparkSession, root: str, raise_on_failure: bool = False) -> DataFrame:
    """Failures per criticality across the event and grant quality results of one run.

    With ``raise_on_failure`` a critical failure ends the job in error, after the results are stored.
    """
    results = consent_event_quality(spark, root).unionByName(granted_consent_quality(spark, root))
    summary = dq.failure_summary(results, read_table(spark, root, "dq_rules"))
    return dq.raise_if_failed(summary) if raise_on_failure else summary


def flag_event_rows(spark: SparkSession, root: str) -> DataFrame:
    """Every event row with its quality flag, failed rule ids and messages."""
    rules = dq.load_rules(read_table(spark, root, "dq_rules"), "consent_events")
    return dq.flag_rows(_full_events(spark, root), rules)


def landing_file_inventory(spark: SparkSession, root: str) -> DataFrame:
    """Per landed file: file date, rows, bad event dates and the event-date span."""
    return cons.file_inventory(_landing(spark, root))


def daily_run(spark: SparkSession, landing: DataFrame, identity: DataFrame, rules: DataFrame,
              days: list[dt.date], events_path: str, grants_path: str, results_path: str,
              raise_on_failure: bool = False) -> DataFrame:
    """Gate, load, score, refresh grants and score again for each day in order.

    A stopped or failed day ends the run: later days are SKIPPED. Every quality
    result row is appended to the results table. With ``raise_on_failure`` the run
    ends in error (``RunFailed``) instead of returning a status table with a failure.
    """
    status_rows = []
    event_rules = dq.load_rules(rules, "consent_events")
    grant_rules = dq.load_rules(rules, "granted_consents")
    criticality = {r.rule_id: r.criticality for r in event_rules + grant_rules}
    # The identity table does not change during a run: count its keys once.
    identity_counts = dq.key_counts(identity, ["party_id", "itc_company_id"])
    halted = False
    for day in days:
        if halted:
            status_rows.append((day, "SKIPPED", 0, 0, 0, 0))
            continue
        gate = dq.integrity_gate(landing_rows_of_day(landing, day), identity_counts)
        if gate.stop:
            status_rows.append((day, "STOPPED", 0, 0, 0, 0))
            halted = True
            continue
        touched, load = load_day(spark, landing, identity, day, events_path, checked=True)
        events = cons.read_events(spark, events_path)
        ev_res = dq.dq_score(events, event_rules, day, run_date=day)
        grant_report = cons.refresh_grants(spark, events_path, grants_path, touched)
        gr_res = dq.dq_score(cons.read_grants(spark, grants_path), grant_rules, day, run_date=day)
        # One result row per rule: collected once, then appended and counted from memory.
        results = ev_res.unionByName(gr_res)
        kept = results.collect()
        spark.createDataFrame(kept, results.schema).write.mode("append").parquet(results_path)
        critical = sum(1 for r in kept if r["dq_status"] == "fail" and criticality.get(r["dq_config_id"]) == "critical")
        status = "FAILED" if critical > 0 else "SUCCESS"
        status_rows.append((day, status, load.rows_read, load.rows_written, grant_report.rows_written, critical))
        halted = status == "FAILED"
    status_df = spark.createDataFrame(status_rows, "file_date date, status string, rows_read bigint, "
                                                   "rows_written bigint, grants_written bigint, critical_fails bigint")
    if raise_on_failure and any(r[1] in ("STOPPED", "FAILED") for r in status_rows):
        raise dq.RunFailed(status_df, "the daily consent run did not succeed")
    return status_df


def consent_daily_run(spark: SparkSession, root: str, first: dt.date = D(2026, 3, 10),
                      last: dt.date = D(2026, 3, 16), raise_on_failure: bool = False) -> DataFrame:
    """The daily job over a range, starting from the tables as loaded before ``first``.

    With ``raise_on_failure`` the job ends in error when a day stops or fails.
    """
    landing, identity = _landing(spark, root), _identity(spark, root)
    events_path, grants_path = run_folder(spark, "consent_events"), run_folder(spark, "granted_consents")
    results_path = run_folder(spark, "dq_results")
    backfill(spark, landing, identity, FIRST_FILE, first - dt.timedelta(days=1), events_path)
    start = cons.read_partitioned(spark, events_path, cons.STORED_EVENT_SCHEMA)
    cons.refresh_grants(spark, events_path, grants_path, partition_keys(start, cons.PARTITION))
    days = [first + dt.timedelta(days=i) for i in range((last - first).days + 1)]
    return daily_run(spark, landing, identity, read_table(spark, root, "dq_rules"), days,
                     events_path, grants_path, results_path, raise_on_failure)


def consent_load_audit(spark: SparkSession, root: str, start: dt.date = FIRST_FILE,
                       end: dt.date = LAST_FILE) -> DataFrame:
    """Per file date of a backfill: landing rows, rows kept after dedup and identity, rows stored.

    ``rows_stored`` counts the rows that survive in the event table once newer files
    have replaced the partitions they share; ``partitions_won`` counts the (company,
    event date) partitions whose rows come from that file date. Summed over the range,
    ``rows_stored`` equals the rows of the backfilled table.
    """
    landing = _landing(spark, root).filter(cons.file_dates_between(start, end))
    fd = cons.file_date("file_name").alias("file_date")
    read = landing.groupBy(fd).agg(
        F.count(F.lit(1)).alias("rows_read"),
        F.count_if(F.col("party_id").isNull() | F.col("consent_transaction_id").isNull()).alias("null_key_rows"))
    batches = cons.consent_batches(landing, _identity(spark, root))
    part = F.struct(*cons.PARTITION)
    kept = batches.groupBy(F.col(cons.FILE_DATE).alias("file_date")).agg(
        F.count(F.lit(1)).alias("rows_kept"), F.count_distinct(part).alias("partitions_touched"))
    stored = cons.latest_file_wins(batches).groupBy(F.col(cons.FILE_DATE).alias("file_date")).agg(
        F.count(F.lit(1)).alias("rows_stored"), F.count_distinct(part).alias("partitions_won"))
    out = read.join(kept, "file_date", "left").join(stored, "file_date", "left")
    return out.select("file_date", "rows_read", "null_key_rows",
                      *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c)
                        for c in ("rows_kept", "partitions_touched", "rows_stored", "partitions_won")])


def consent_events_with_tier(spark: SparkSession, root: str) -> DataFrame:
    """Every stored consent event with the value tier its person had that day, and how old that tier was."""
    tiers = value_tiers_by_month(spark, root).select("id", F.col("process_date").alias("tier_date"), "tier")
    events = _full_events(spark, root).select("itc_company_id", "consent_date", "customer_id", "conset_transaction_id",
                                              "id", "conset_id", "consent_type")
    return attach_as_of(events, "consent_date", tiers, "id", "tier_date", ["tier"]).select(
        *events.columns, "tier", "tier_date", F.datediff("consent_date", "tier_date").alias("tier_age"))
