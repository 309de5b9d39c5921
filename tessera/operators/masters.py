"""Versioned masters and current tables built from snapshot feeds.

Change detection hashes the tracked columns as a JSON object, so ('ab', 'c') and
('a', 'bc') differ and NULL is not confused with an empty string. History is
append-only: a version is never rewritten; validity dates and the current flag
are derived when reading.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.session import workspace
from tessera.sources.sinks import WriteReport, path_exists, replace_partitions


def change_hash(tracked: Sequence[str]) -> Column:
    """SHA-256 of the tracked values as JSON (field names included, NULLs kept)."""
    return F.sha2(F.to_json(F.struct(*[F.col(c) for c in tracked]), {"ignoreNullFields": "false"}), 256)


def build_versions(feed: DataFrame, key: str, tracked: Sequence[str], date_col: str = "snapshot_date") -> DataFrame:
    """All versions from a whole feed, as if its snapshots were applied in date order.

    A snapshot row is new for an unseen key, modified when its hash differs from the
    key's previous appearance, else unchanged (dropped). Windows run per key over
    its own snapshots only -- a handful of rows.
    """
    rows = feed.select(key, date_col, *tracked).distinct().withColumn("change_hash", change_hash(tracked))
    w = Window.partitionBy(key).orderBy(date_col)
    prev = F.lag("change_hash").over(w)
    labelled = rows.withColumn("change_type", F.when(prev.isNull(), "new")
                               .when(prev != F.col("change_hash"), "modified"))
    return (labelled.filter(F.col("change_type").isNotNull())
            .withColumnRenamed(date_col, "valid_from"))


def with_validity(versions: DataFrame, key: str) -> DataFrame:
    """Add ``valid_to`` (day before the next version) and ``is_current``."""
    w = Window.partitionBy(key).orderBy("valid_from")
    nxt = F.lead("valid_from").over(w)
    return versions.withColumns({"valid_to": F.date_sub(nxt, 1), "is_current": nxt.isNull()})


def newest_versions(versions: DataFrame, key: str, tracked: Sequence[str]) -> DataFrame:
    """The newest version per key (one grouped max, no window)."""
    best = F.max(F.struct("valid_from", "change_hash", *tracked)).alias("b")
    return versions.groupBy(key).agg(best).select(key, "b.*")


def detect_changes(source: DataFrame, master: DataFrame, key: str, tracked: Sequence[str]) -> DataFrame:
    """Label source rows new, modified or unchanged against the master's newest versions.

    ``changed_columns`` lists differing tracked columns in their given order (NULL
    equals NULL; values compared whole).
    """
    newest = newest_versions(master, key, tracked).select(key, *[F.col(c).alias(f"__m_{c}") for c in tracked],
                                                           F.lit(True).alias("__known"))
    j = source.join(newest, key, "left")
    diffs = F.array(*[F.when(~F.col(c).eqNullSafe(F.col(f"__m_{c}")), F.lit(c)) for c in tracked])
    changed = F.array_join(F.filter(diffs, lambda x: x.isNotNull()), ",")
    kind = (F.when(F.col("__known").isNull(), "new").when(changed != "", "modified").otherwise("unchanged"))
    return j.select(key, kind.alias("change_type"),
                    F.when(F.col("__known").isNull(), F.lit("")).otherwise(changed).alias("changed_columns"),
                    *tracked)


def append_versions(spark: SparkSession, snapshot: DataFrame, history_path: str, key: str,
                    tracked: Sequence[str], as_of: str) -> int:
    """Append new and modified rows of one snapshot dated ``as_of`` to a version table.

    Rows for keys whose newest version is already dated ``as_of`` or later are
    skipped, so re-applying a snapshot (or an older one) adds nothing.
    """
    src = snapshot.select(key, *tracked).distinct()
    if path_exists(spark, history_path):
        history = spark.read.parquet(history_path)
        newest = newest_versions(history, key, tracked)
        labelled = detect_changes(src, history, key, tracked)
        fresh = labelled.join(newest.select(key, "valid_from"), key, "left").filter(
            F.col("valid_from").isNull() | (F.col("valid_from") < F.lit(as_of).cast("date")))
        fresh = fresh.filter(F.col("change_type") != "unchanged").drop("valid_from", "changed_columns")
    else:
        fresh = src.withColumn("change_type", F.lit("new"))
    rows = fresh.select(key, F.lit(as_of).cast("date").alias("valid_from"), "change_type",
                        change_hash(tracked).alias("change_hash"), *tracked)
    workspace(spark)
    rows = rows.checkpoint(eager=True)
    n = rows.count()
    rows.write.mode("append").parquet(history_path)
    return n


def key_bucket(key: str, buckets: int) -> Column:
    """Stable hash bucket of a key: the physical partition of an upsertable table."""
    return F.pmod(F.xxhash64(F.col(key)), F.lit(buckets)).cast("int")


def upsert_table(spark: SparkSession, batch: DataFrame, path: str, key: str, buckets: int = 16) -> WriteReport:
    """Upsert ``batch`` into a table partitioned by key bucket, rewriting touched buckets only.

    Target rows of a touched bucket are replaced by the batch row with the same key
    or kept; new keys are inserted. The merged buckets are checkpointed before they
    overwrite the buckets they were read from. ``buckets`` sets how much of the table a
    batch rewrites, not how many tasks write: a large bucket is split over several.
    """
    b = batch.withColumn("__bucket", key_bucket(key, buckets))
    if path_exists(spark, path):
        target = spark.read.schema(b.schema).option("basePath", path).parquet(path)
        touched = b.select("__bucket").distinct()
        current = target.join(touched, "__bucket", "left_semi")
        kept = current.join(b.select(key), key, "left_anti")
        merged = kept.unionByName(b)
    else:
        merged = b
    workspace(spark)
    merged = merged.checkpoint(eager=True)
    return replace_partitions(merged, path, ["__bucket"], big_partitions=True)
