"""Consent pipeline: landing rows -> consent event table -> granted-consent table.

A day's landing rows become a *batch*: rows without party or transaction id are
dropped, each (party, transaction) keeps its newest event, the person id is
resolved through the identity map and only the chosen companies stay. The event
table is partitioned by (company, event date); a batch replaces the partitions it
holds. Each stored row carries ``source_file_date`` (the file date whose batch
wrote it) so that replaying an older file can never overwrite a partition that a
newer file already wrote: loading files in any order, or twice, ends in the same
table as loading them once in date order.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import (DateType, LongType, StringType, StructField, StructType,
                               TimestampType)

from tessera.functions.scalars import strict_date
from tessera.operators.clean import dedup_latest, drop_null_keys
from tessera.session import workspace
from tessera.sources.landing import file_date
from tessera.sources.sinks import (WriteReport, partition_keys, read_partitioned, read_partitions,
                                  replace_partitions)

COMPANIES = ("015", "1015")
RECORD_SOURCE = "LPDP"
PARTITION = ["itc_company_id", "consent_date"]
LANDING_KEY = ["party_id", "consent_transaction_id"]
FILE_DATE = "source_file_date"

_S, _D = StringType(), DateType()
EVENT_SCHEMA = StructType([
    StructField("process_date", _D), StructField("itc_company_id", _S),
    StructField("itc_company_name", _S), StructField("business_unit_id", _S),
    StructField("business_unit", _S), StructField("conset_transaction_id", _S),
    StructField("customer_id", _S), StructField("id", _S), StructField("conset_id", _S),
    StructField("documento_legal_id", _S), StructField("approval_channel_id", _S),
    StructField("employee_id", _S), StructField("place_id", _S), StructField("consent_type", _S),
    StructField("consent_date", _D), StructField("signed_document", _S),
    StructField("record_source", _S), StructField("load_date", TimestampType()),
    StructField("creation_user", _S), StructField("dq_flag_ind", LongType()),
    StructField("dq_control_msg", _S), StructField("dq_config_id", _S),
])
EVENT_COLUMNS = EVENT_SCHEMA.fieldNames()
STORED_EVENT_SCHEMA = StructType(EVENT_SCHEMA.fields + [StructField(FILE_DATE, _D)])

GRANT_SCHEMA = StructType([
    StructField("process_date", _D), StructField("itc_company_id", _S),
    StructField("itc_company_name", _S), StructField("business_unit_id", _S),
    StructField("business_unit", _S), StructField("id", _S),
    StructField("documento_legal_id", _S), StructField("approval_channel_id", _S),
    StructField("approval_channel_name", _S), StructField("employee_id", _S),
    StructField("place_id", _S), StructField("consent_date", _D),
    StructField("signed_document", _S), StructField("record_source", _S),
    StructField("load_date", TimestampType()), StructField("creation_user", _S),
    StructField("dq_flag_ind", LongType()), StructField("dq_control_msg", _S),
    StructField("dq_config_id", _S),
])
GRANT_COLUMNS = GRANT_SCHEMA.fieldNames()


def resolved_identity(identity: DataFrame) -> DataFrame:
    """One person id per (party, company): newest snapshot, ties to the greatest (load_date, id)."""
    clean = drop_null_keys(identity.select("party_id", "itc_company_id", "process_date", "load_date", "id"),
                           ["party_id", "itc_company_id"])
    return dedup_latest(clean, ["party_id", "itc_company_id"], ["process_date", "load_date", "id"]).select(
        "party_id", "itc_company_id", "id")


def consent_batches(landing: DataFrame, identity: DataFrame, companies: Sequence[str] = COMPANIES,
                    run_at: Column | None = None, run_user: Column | None = None,
                    resolved: bool = False) -> DataFrame:
    """Event rows of every file date in ``landing`` (stored schema, with ``source_file_date``).

    Dedup is per file date, so a frame holding many days yields each day's own batch
    in one pass. The newest event per (party, transaction) is the greatest
    ``consent_date_time`` text, then (``consent_type``, ``consent_id``,
    ``consent_date``), NULL lowest; it is picked before the company filter. ``resolved``
    says that ``identity`` comes from ``resolved_identity``.
    """
    dated = file_date("file_name")
    unknown = F.raise_error(F.concat(F.lit("no file date in the path "), F.coalesce("file_name", F.lit("NULL"))))
    rows = landing.withColumn(FILE_DATE, F.coalesce(dated, unknown.cast("date")))
    rows = drop_null_keys(rows, LANDING_KEY).drop("file_name")
    newest = dedup_latest(rows, [FILE_DATE, *LANDING_KEY],
                          ["consent_date_time", "consent_type", "consent_id", "consent_date"])
    people = identity if resolved else resolved_identity(identity)
    joined = newest.join(people, ["party_id", "itc_company_id"], "inner")
    joined = joined.filter(F.col("itc_company_id").isin(*companies))
    return joined.select(
        strict_date("process_date").alias("process_date"), "itc_company_id", "itc_company_name",
        "business_unit_id", "business_unit",
        F.col("consent_transaction_id").alias("conset_transaction_id"),
        F.col("party_id").alias("customer_id"), "id", F.col("consent_id").alias("conset_id"),
        "documento_legal_id", "approval_channel_id", "employee_id", "place_id", "consent_type",
        strict_date("consent_date").alias("consent_date"), "signed_document",
        F.lit(RECORD_SOURCE).alias("record_source"),
        (run_at if run_at is not None else F.current_timestamp()).alias("load_date"),
        (run_user if run_user is not None else F.current_user()).alias("creation_user"),
        F.lit(None).cast("bigint").alias("dq_flag_ind"), F.lit(None).cast("string").alias("dq_control_msg"),
        F.lit(None).cast("string").alias("dq_config_id"), FILE_DATE)


def _null_safe(left: DataFrame, right: DataFrame, cols: Sequence[str]) -> Column:
    cond = None
    for c in cols:
        e = left[c].eqNullSafe(right[c])
        cond = e if cond is None else cond & e
    return cond


def latest_file_wins(batches: DataFrame, partition_cols: Sequence[str] = PARTITION) -> DataFrame:
    """Keep, for each partition, only the rows of the newest file date that holds it.

    Equal to loading the file dates one by one in ascending order with partition
    replacement. The batch is checkpointed, as it is read for the winners and again for
    the rows; Spark broadcasts the winners, a row per partition, while they are few.
    """
    workspace(batches.sparkSession)
    batches = batches.checkpoint(eager=True)
    winners = batches.groupBy(*partition_cols).agg(F.max(FILE_DATE).alias("__winner"))
    cond = _null_safe(batches, winners, partition_cols) & (batches[FILE_DATE] == winners["__winner"])
    return batches.join(winners, cond, "left_semi")


def apply_batches(spark: SparkSession, batches: DataFrame, table_path: str,
                  partition_cols: Sequence[str] = PARTITION, reloaded: Sequence[dt.date] = (),
                  scope: Sequence[tuple] = ()) -> WriteReport:
    """Write batches into the event table, file dates taking effect in ascending order.

    Partitions already written by a newer file than the incoming one are kept, so
    replaying an old file or a sub-range changes nothing. Only the partitions the
    batch touches are read (their newest stored file date, a row per partition), and
    the incoming rows are checkpointed first, so the write never reads what it
    overwrites. Partitions stored by a ``reloaded`` file date may go back to an older
    file; those of them in ``scope`` that no incoming row falls into are emptied.
    """
    workspace(spark)
    cols = list(partition_cols)
    incoming = latest_file_wins(batches, cols).select(*STORED_EVENT_SCHEMA.fieldNames()).checkpoint(eager=True)
    keys = list(dict.fromkeys(partition_keys(incoming, cols) + [tuple(k) for k in scope]))
    stored = read_partitions(spark, table_path, STORED_EVENT_SCHEMA, cols, keys)
    manifest = [tuple(r) for r in stored.groupBy(*cols).agg(F.max(FILE_DATE)).collect()]
    rows = incoming
    if manifest:
        schema = StructType([STORED_EVENT_SCHEMA[c] for c in cols] + [StructField("__stored", DateType())])
        newest = spark.createDataFrame(manifest, schema)
        cond = _null_safe(incoming, newest, cols)
        joined = incoming.join(F.broadcast(newest), cond, "left")
        open_ = newest["__stored"].isNull() | (incoming[FILE_DATE] >= newest["__stored"])
        if reloaded:
            open_ = open_ | newest["__stored"].isin(list(reloaded))
        rows = joined.filter(open_).select(
            *[incoming[c] for c in STORED_EVENT_SCHEMA.fieldNames()])
    filled = set(partition_keys(incoming, cols)) if scope else set()
    emptied = [k[:-1] for k in manifest if k[:-1] not in filled and k[-1] in reloaded]
    report = replace_partitions(rows, table_path, cols, scope=emptied or None)
    report.rows_read = incoming.count()
    report.touched = keys
    return report


def read_events(spark: SparkSession, table_path: str) -> DataFrame:
    """The event table as its public columns."""
    return read_partitioned(spark, table_path, STORED_EVENT_SCHEMA).select(*EVENT_COLUMNS)


def granted(events: DataFrame, purpose: str = "CP_2", decision: str = "otorgado",
            companies: Sequence[str] = COMPANIES, run_at: Column | None = None,
            run_user: Column | None = None) -> DataFrame:
    """Grant rows: events of exactly this purpose and decision in the chosen companies.

    Spellings are compared exactly ('OTORGADO' or ' otorgado' are not grants). A later
    rejection does not remove an earlier grant; see ``current_status`` for that.
    """
    g = events.filter((F.col("conset_id") == purpose) & (F.col("consent_type") == decision)
                      & F.col("itc_company_id").isin(*companies))
    return g.select(
        "process_date", "itc_company_id", "itc_company_name", "business_unit_id", "business_unit", "id",
        "documento_legal_id", "approval_channel_id", F.lit(None).cast("string").alias("approval_channel_name"),
        "employee_id", "place_id", "consent_date", "signed_document",
        F.lit(RECORD_SOURCE).alias("record_source"),
        (run_at if run_at is not None else F.localtimestamp().cast("timestamp")).alias("load_date"),
        (run_user if run_user is not None else F.current_user()).alias("creation_user"),
        F.lit(None).cast("bigint").alias("dq_flag_ind"), F.lit(None).cast("string").alias("dq_control_msg"),
        F.lit(None).cast("string").alias("dq_config_id"))


def refresh_grants(spark: SparkSession, events_path: str, grants_path: str, scope: Sequence[tuple],
                   **kwargs) -> WriteReport:
    """Rebuild the grant partitions named in ``scope`` from the event table.

    Only the scope's event partitions are read and only the scope's grant partitions
    are written; a scope partition that no longer has any grant is emptied.
    """
    keys = list(dict.fromkeys(tuple(k) for k in scope))
    events = read_partitions(spark, events_path, STORED_EVENT_SCHEMA, PARTITION, keys).select(*EVENT_COLUMNS)
    return replace_partitions(granted(events, **kwargs), grants_path, PARTITION, scope=keys)


def read_grants(spark: SparkSession, grants_path: str) -> DataFrame:
    return read_partitioned(spark, grants_path, GRANT_SCHEMA).select(*GRANT_COLUMNS)


def current_status(events: DataFrame, purpose: str = "CP_2", decision: str = "otorgado") -> DataFrame:
    """Each person's last decision per company for one purpose: a later rejection withdraws a grant.

    Last = latest event date, then greatest transaction id, then greatest decision
    (NULL lowest). ``events`` counts the purpose's events of the pair.
    """
    e = events.filter((F.col("conset_id") == purpose) & F.col("id").isNotNull() & F.col("consent_date").isNotNull())
    best = F.max(F.struct("consent_date", "conset_transaction_id", "consent_type"))
    out = e.groupBy("id", "itc_company_id").agg(best.alias("b"), F.count(F.lit(1)).alias("events"))
    return out.select("id", "itc_company_id", F.col("b.consent_type").alias("last_decision"),
                      F.col("b.consent_date").alias("last_consent_date"),
                      F.col("b.conset_transaction_id").alias("last_transaction_id"),
                      F.coalesce(F.col("b.consent_type") == decision, F.lit(False)).alias("is_granted"),
                      "events")


def grant_periods(batches: DataFrame, as_of: dt.date, purpose: str = "CP_2", grants: str = "otorgado",
                  withdrawals: Sequence[str] = ("rechazado", "revocado")) -> DataFrame:
    """The periods in which each person's consent for one purpose was held, per company.

    ``batches`` holds the event rows of all file dates; an event in several files counts
    once, as in the newest. A period goes from the first grant while none is open to the
    next withdrawal; one still open has no ``withdrawn_on`` and counts its days to ``as_of``.
    """
    columns = ["consent_date", "consent_type", "conset_id", "id", "itc_company_id"]
    events = dedup_latest(batches.select("customer_id", "conset_transaction_id", FILE_DATE, *columns),
                          ["customer_id", "conset_transaction_id"], [FILE_DATE])
    grant = F.col("consent_type") == grants
    events = events.filter((F.col("conset_id") == purpose) & F.col("id").isNotNull() & F.col("consent_date").isNotNull()
                           & F.col("consent_type").isin(grants, *withdrawals))
    order = Window.partitionBy("id", "itc_company_id").orderBy("consent_date", "conset_transaction_id", "consent_type")
    opens = grant & ~F.lag(grant, 1, False).over(order)
    numbered = events.withColumn("opens", opens).withColumn(
        "period", F.count_if("opens").over(order.rowsBetween(Window.unboundedPreceding, 0)).cast("int"))
    periods = numbered.filter("period > 0").groupBy("id", "itc_company_id", "period").agg(
        F.min(F.when(grant, F.col("consent_date"))).alias("granted_on"),
        F.min(F.when(~grant, F.col("consent_date"))).alias("withdrawn_on"), F.count_if(grant).alias("grants"))
    until = F.coalesce("withdrawn_on", F.lit(as_of))
    return periods.withColumn("days_held", F.greatest(F.datediff(until, "granted_on"), F.lit(0)))


def file_inventory(landing: DataFrame) -> DataFrame:
    """Per landed file: its date, rows, unparseable event dates and the valid event-date span."""
    d = strict_date("consent_date")
    per = landing.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(d.isNull()).alias("bad_dates"),
        F.count_distinct(d).alias("event_dates"),
        F.min(d).alias("min_event_date"), F.max(d).alias("max_event_date"))
    fd = file_date("file_name")
    return per.select("file_name", fd.alias("file_date"), "rows", "bad_dates", "event_dates",
                      "min_event_date", "max_event_date",
                      F.datediff(fd, F.col("min_event_date")).cast("int").alias("max_lag_days"))


def file_dates_between(start: dt.date, end: dt.date) -> Column:
    """Filter for landing rows whose folder date lies in ``[start, end]``."""
    return file_date("file_name").between(F.lit(start).cast("date"), F.lit(end).cast("date"))
