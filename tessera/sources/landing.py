"""Landing files: dated folders of gzip, pipe-delimited text files with no header.

Layout: ``<root>/YYYYMMDD/<batch>/<name>.txt.gz``. Every value is text; quoted
values may hold the delimiter and line breaks. Gzip files do not split, so each
file is one task: many files per day spread the work, one huge file does not.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

# Column order of the consent landing file, as the provider writes it.
CONSENT_LANDING_COLUMNS = [
    "process_date", "itc_company_id", "itc_company_name", "business_unit_id", "business_unit",
    "consent_transaction_id", "party_id", "consent_id", "documento_legal_id", "approval_channel_id",
    "approval_channel_name", "employee_id", "place_id", "consent_type", "consent_date",
    "consent_date_time", "signed_document", "record_source", "load_date", "creation_user",
]

# Folder date inside a landed file's path.
CONSENT_FOLDER_PATTERN = r"landing/consent/([0-9]{8})/"


def text_schema(columns: list[str]) -> StructType:
    """All-text schema: landing files are never type-inferred."""
    return StructType([StructField(c, StringType(), True) for c in columns])


def folder_name(day: dt.date | str) -> str:
    """``YYYYMMDD`` folder name of a date."""
    if isinstance(day, str):
        day = dt.date.fromisoformat(day)
    return day.strftime("%Y%m%d")


def file_date(path: Column | str, pattern: str = CONSENT_FOLDER_PATTERN) -> Column:
    """Data date of a row taken from its file path (first group of ``pattern``, ``yyyyMMdd``)."""
    p = F.col(path) if isinstance(path, str) else path
    digits = F.regexp_extract(p, pattern, 1)
    return F.try_to_date(F.nullif(digits, F.lit("")), "yyyyMMdd")


def read_landing(spark: SparkSession, root: str, day: dt.date | str | list,
                 columns: list[str] | None = None, lag_days: int = 0,
                 sep: str = "|") -> DataFrame:
    """Read the folder of ``day - lag_days`` (or of several days) as all-text rows plus ``file_name``.

    Raises ``FileNotFoundError`` when a folder is missing or they hold no rows, so a
    load fails before it writes anything.
    """
    days = day if isinstance(day, list) else [day]
    days = [dt.date.fromisoformat(d) if isinstance(d, str) else d for d in days]
    folders = [f"{root.rstrip('/')}/{folder_name(d - dt.timedelta(days=lag_days))}" for d in days]
    folder = ",".join(folders)
    schema = text_schema(columns or CONSENT_LANDING_COLUMNS)
    try:
        df = (spark.read.schema(schema)
              .option("sep", sep).option("header", "false")
              .option("multiLine", "true").option("quote", '"').option("escape", '"')
              .option("mode", "PERMISSIVE")
              .option("recursiveFileLookup", "true")
              .csv(folders))
    except Exception as exc:  # Spark raises AnalysisException [PATH_NOT_FOUND]
        if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
            raise FileNotFoundError(f"no landing folder {folder}") from exc
        raise
    df = df.withColumn("file_name", F.col("_metadata.file_path"))
    if df.isEmpty():
        raise FileNotFoundError(f"landing folder {folder} holds no rows")
    return df


def landing_rows_of_day(landing: DataFrame, day: dt.date | str,
                        marker: str = "landing/consent/") -> DataFrame:
    """Rows of an already-parsed landing table whose folder date is ``day``."""
    return landing.filter(F.col("file_name").contains(f"{marker}{folder_name(day)}/"))
