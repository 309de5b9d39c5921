"""Partitioned Parquet tables: create, replace partitions, upsert, export.

Parquet has no MERGE or DELETE, so every change is expressed as a rewrite of
whole partitions with Spark's dynamic partition overwrite: a write replaces
exactly the partitions that its rows fall into and leaves the rest alone.
Whatever is read from a table that is about to be overwritten is first cut from
the table with a reliable checkpoint (``spark.checkpoint.dir``).
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tessera.session import apply_job_conf, run_folder

NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_ESCAPED = set('"#%\'*/:=?\\\x7f{[]^')


@dataclass
class WriteReport:
    """Rows a write stored, rows it was given, partitions of its scope it emptied, and the partition keys it touched."""

    rows_written: int
    rows_read: int = 0
    partitions_emptied: int = 0
    touched: list = field(default_factory=list)


def _escape(value: str) -> str:
    return "".join(f"%{ord(ch):02X}" if ch in _ESCAPED or ord(ch) < 32 else ch for ch in value)


def partition_folder(path: str, cols: Sequence[str], values: Sequence[object]) -> str:
    """Folder of one partition, named the way Spark's writer names it."""
    parts = []
    for col, value in zip(cols, values):
        text = NULL_PARTITION if value is None or value == "" else _escape(str(value))
        parts.append(f"{col}={text}")
    return "/".join([path.rstrip("/")] + parts)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists, asked of the Hadoop file system that serves it."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hpath)


def read_partitioned(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a partitioned table with a fixed schema; a table never written is empty.

    The schema keeps partition values as written (``'015'`` stays text).
    """
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).option("basePath", path).parquet(path)


def _observed_rows(obs: Observation, df: DataFrame) -> int:
    """Rows counted while writing; inside a streaming micro-batch the metric may be
    unavailable, and the (checkpointed) input is counted instead."""
    try:
        return int(obs.get.get("rows", 0))
    except Exception:
        return df.count()


def write_table(df: DataFrame, path: str, partition_by: Sequence[str] = (),
                sort_by: Sequence[str] = (), cluster_by: Sequence[str] = (),
                mode: str = "overwrite") -> WriteReport:
    """Create or replace a table.

    ``sort_by`` sorts rows inside each file. ``cluster_by`` range-partitions the rows
    first, so each file covers its own key range and Parquet min/max statistics let
    readers skip files on key lookups.
    """
    apply_job_conf(df.sparkSession)
    obs = Observation("write_table")
    out = df.observe(obs, F.count(F.lit(1)).alias("rows"))
    if cluster_by:
        out = out.repartitionByRange(*cluster_by).sortWithinPartitions(*cluster_by)
    elif partition_by:
        out = out.hint("rebalance", *partition_by)
    if sort_by:
        # Spark sorts a partitioned write by its partition columns; leading with them keeps this order.
        out = out.sortWithinPartitions(*partition_by, *sort_by)
    writer = out.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return WriteReport(rows_written=_observed_rows(obs, df))


def settle(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet into a fresh shared folder and read it back.

    Cuts the lineage, and gives the planner the true size, so that it broadcasts the
    table only when it is below the session's threshold.
    """
    path = run_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def partition_keys(df: DataFrame, cols: Sequence[str]) -> list[tuple]:
    """Distinct partition keys of a frame (metadata: one small row per partition)."""
    return [tuple(r) for r in df.select(*cols).distinct().collect()]


def read_partitions(spark: SparkSession, path: str, schema: StructType, cols: Sequence[str],
                    keys: Sequence[tuple]) -> DataFrame:
    """Read only the named partitions of a table (those that exist).

    Without a metastore, reading a partitioned folder lists every partition; a job
    that touches a few partitions of a large table reads just their folders.
    """
    folders = [f for f in (partition_folder(path, cols, k) for k in keys) if path_exists(spark, f)]
    if not folders:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).option("basePath", path).parquet(*folders)


def replace_partitions(batch: DataFrame, path: str, partition_cols: Sequence[str],
                       scope: Sequence[tuple] | None = None,
                       sort_by: Sequence[str] = (), big_partitions: bool = False,
                       as_dealt: bool = False) -> WriteReport:
    """Replace the partitions that ``batch`` holds; leave every other partition as it is.

    ``scope`` (partition keys) names partitions that must end up holding exactly the
    batch's rows for them: a scope partition that exists and gets no batch rows is
    emptied rather than left stale. NULL partition values are one partition each, so
    a rerun with NULL keys replaces rather than duplicates. Idempotent: writing the
    same batch twice leaves the same table. ``big_partitions`` is for tables whose
    partitions are large (monthly snapshots of every customer). ``as_dealt`` writes the
    rows from the tasks they lie in, for a batch of few partitions that was stored before.
    """
    spark = batch.sparkSession
    apply_job_conf(spark)
    cols = list(partition_cols)
    existing = []
    if scope is not None:
        existing = [k for k in dict.fromkeys(tuple(k) for k in scope)
                    if path_exists(spark, partition_folder(path, cols, k))]
    obs = Observation("replace_partitions")
    out = batch.observe(obs, F.count(F.lit(1)).alias("rows"))
    if as_dealt:
        pass
    elif big_partitions:
        # A partition may hold millions of rows (a monthly snapshot): rebalance, so AQE
        # splits it over as many tasks and files as its size needs.
        out = out.hint("rebalance", *cols)
    else:
        # Small partitions (a company's events of one day): one task and file each, all
        # partitions written in parallel.
        parts = int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
        out = out.repartition(parts, *cols)
    if sort_by:
        out = out.sortWithinPartitions(*cols, *sort_by)
    out.write.mode("overwrite").partitionBy(*cols).parquet(path)
    report = WriteReport(rows_written=_observed_rows(obs, batch))
    if existing:
        written = set(partition_keys(batch, cols))
        emptied = [k for k in existing if k not in written]
        data_cols = [f for f in batch.schema.fields if f.name not in cols]
        empty = spark.createDataFrame([], StructType(data_cols))
        for key in emptied:
            empty.write.mode("overwrite").parquet(partition_folder(path, cols, key))
        report.partitions_emptied = len(emptied)
    return report


def add_columns(df: DataFrame, schema: StructType) -> DataFrame:
    """Add the columns of ``schema`` that ``df`` lacks as typed NULLs; never drop any."""
    present = set(df.columns)
    missing = {f.name: F.lit(None).cast(f.dataType) for f in schema.fields if f.name not in present}
    return df.withColumns(missing) if missing else df


def upsert(target: DataFrame, source: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Matched target rows are replaced by the source row; new keys are inserted; others stay."""
    cond = [target[k].eqNullSafe(source[k]) for k in keys]
    kept = target.join(source.select(*keys), cond, "left_anti")
    return kept.unionByName(source, allowMissingColumns=True)


def update_columns(target: DataFrame, source: DataFrame, keys: Sequence[str],
                   columns: Sequence[str], flag: str | None = None) -> DataFrame:
    """Overwrite ``columns`` on target rows whose key the source has; no row added or removed.

    ``source`` must hold at most one row per key (dedup it first), so the left join
    cannot multiply target rows.
    """
    src = source.select(*keys, *[F.col(c).alias(f"__new_{c}") for c in columns],
                        F.lit(True).alias("__matched"))
    joined = target.join(src, list(keys), "left")
    out = joined.withColumns({
        c: F.when(F.col("__matched"), F.col(f"__new_{c}")).otherwise(F.col(c)) for c in columns})
    if flag:
        out = out.withColumn(flag, F.coalesce(F.col("__matched"), F.lit(False)))
    return out.select(*target.columns, *([flag] if flag else []))


def scan_range(df: DataFrame, date_col: str, start, end) -> DataFrame:
    """Rows whose ``date_col`` lies in ``[start, end]``; the filter reaches the Parquet scan."""
    return df.filter(F.col(date_col).between(F.lit(start).cast("date"), F.lit(end).cast("date")))


def latest_snapshot(df: DataFrame, date_col: str) -> DataFrame:
    """Rows of the table's newest ``date_col`` (a one-row aggregate joined back)."""
    newest = df.agg(F.max(date_col).alias("__newest"))
    return df.join(F.broadcast(newest), F.col(date_col) == F.col("__newest"), "left_semi")


def export_text(df: DataFrame, path: str | None = None) -> DataFrame:
    """Cast every column to text (dates ``yyyy-MM-dd``, decimals with their scale)."""
    out = df.select(*[F.col(c).cast("string").alias(c) for c in df.columns])
    if path:
        out.write.mode("overwrite").parquet(path)
    return out
