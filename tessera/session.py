"""Session helpers: building a session and locating the shared work folder."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: ANSI casts stay strict (we use try_* where a
# value may be bad), timestamps are wall-clock in UTC, AQE re-plans shuffles
# and splits skewed join partitions at run time.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.sources.partitionColumnTypeInference.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str | None = None, app_name: str = "tessera",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs expect."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def apply_job_conf(spark: SparkSession) -> None:
    """Apply the session settings that change query semantics or writes.

    Jobs call this so that a session made elsewhere behaves the same: dynamic
    partition overwrite (replace only the partitions a batch holds) and string
    partition values (company ``'015'`` must not read back as ``15``).
    """
    for key in ("spark.sql.session.timeZone",
                "spark.sql.sources.partitionOverwriteMode",
                "spark.sql.sources.partitionColumnTypeInference.enabled"):
        if spark.conf.get(key, None) != DEFAULT_CONF[key]:
            spark.conf.set(key, DEFAULT_CONF[key])


def workspace(spark: SparkSession) -> str:
    """The shared folder that the cluster names in ``spark.checkpoint.dir``.

    Tables that a job writes for later stages, and lineage cuts, go there; the
    folder must be visible to every executor, so no machine-local fallback is
    used.
    """
    folder = spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        folder = spark.sparkContext.getCheckpointDir()
    if not folder:
        raise RuntimeError("spark.checkpoint.dir is not set; point it at a shared folder")
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(folder)
    return folder.rstrip("/")


def run_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` inside the shared workspace."""
    return f"{workspace(spark)}/tessera/{job}/{uuid.uuid4().hex}"
