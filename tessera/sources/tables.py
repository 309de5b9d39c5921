"""Reading the Parquet tables a job works on."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(root: str, name: str) -> str:
    """Location of table ``name`` inside a folder of ``<name>.parquet`` tables."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one Parquet table; filters and column choices made later reach the scan."""
    return spark.read.parquet(table_path(root, name))


def register_views(spark: SparkSession, root: str, names: list[str]) -> None:
    """Expose tables as temporary views for ``spark.sql``."""
    for name in names:
        read_table(spark, root, name).createOrReplaceTempView(name)
