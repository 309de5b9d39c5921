"""Retail lines stored so that looking up one customer and looking up one day both read few files.

Sorting by one column only helps lookups by that column. Here each column is cut into equally
filled ranges, and the bits of the range numbers are interleaved into one sort key, so that
a file covers a small range of every column, and its statistics rule it out for other values.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from tessera.operators.retail import distinct_lines
from tessera.session import run_folder
from tessera.sources.sinks import settle
from tessera.sources.tables import read_table

RANGE_BITS = 5


def _as_number(df: DataFrame, name: str) -> Column:
    """A number in the order of the column's values: a text's first seven bytes, or the days or value of others."""
    if isinstance(df.schema[name].dataType, StringType):
        return F.conv(F.rpad(F.hex(F.substring(F.col(name).cast("binary"), 1, 7)), 14, "0"), 16, 10).cast("long")
    return F.unix_date(name).cast("long") if df.schema[name].dataType.typeName() == "date" else F.col(name).cast("long")


def _range_number(number: Column, edges: Sequence[int] | None) -> Column:
    """How many of the edges lie below a value; a missing value counts as the lowest."""
    limits = F.array(*map(F.lit, edges or [])).cast("array<bigint>")
    return F.coalesce(F.size(F.filter(limits, lambda edge: edge < number)), F.lit(0))


def write_clustered(df: DataFrame, path: str, columns: Sequence[str], files: int) -> DataFrame:
    """Writes ``df`` into about ``files`` files, each with a small range of every one of ``columns``; returns the table.

    A value that fills several files by itself is spread over them by the other columns.
    """
    numbers = {f"__{c}": _as_number(df, c) for c in columns}
    cuts = [n / 2**RANGE_BITS for n in range(1, 2**RANGE_BITS)]
    edges = df.select(*[n.alias(c) for c, n in numbers.items()]).agg(
        *[F.percentile_approx(c, cuts, 10_000).alias(c) for c in numbers]).first()
    place = F.lit(0).cast("long")
    for turn, (name, number) in enumerate(numbers.items()):
        part = _range_number(number, edges[name])
        for bit in range(RANGE_BITS):
            place = place + F.shiftleft(F.shiftright(part, bit).bitwiseAND(1).cast("long"), bit * len(columns) + turn)
    keyed = df.withColumn("__place", place)
    keyed.repartitionByRange(files, "__place", *columns).sortWithinPartitions("__place", *columns).drop(
        "__place").write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def file_shares(table: DataFrame, column: str) -> DataFrame:
    """How many of the table's files may hold a value of ``column``, on average: one row with the share.

    Every file's smallest and largest value are looked up in the numbered list of all values,
    which tells how many values lie between them.
    """
    ranges = settle(table.groupBy(F.col("_metadata.file_path").alias("file")).agg(
        F.count("*").alias("rows"), F.min(column).alias("low"), F.max(column).alias("high")), "file_ranges")
    values = table.select(F.col(column).alias("value")).filter("value is not null").distinct()
    # Ids count up inside a part, and parts follow each other: a part's first number is the size of those before.
    numbered = settle(values.repartitionByRange("value").sortWithinPartitions("value").withColumn(
        "n", F.monotonically_increasing_id()).withColumn("part", F.shiftright("n", 33)), "numbered_values")
    before = F.coalesce(F.sum("size").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    parts = numbered.groupBy("part").agg(F.count("*").alias("size")).withColumn("before", before)
    places = numbered.join(parts, "part").select("value", (F.col("before") + F.col("n").bitwiseAND(2**33 - 1)).alias("n"))
    spans = ranges.join(places.toDF("low", "first"), "low", "left").join(places.toDF("high", "last"), "high", "left")
    total = values.agg(F.count("*").alias("filter_values"))
    return spans.agg(F.sum("rows").alias("rows"), F.count("*").alias("files"), F.coalesce(F.sum(
        F.col("last") - F.col("first") + 1), F.lit(0)).alias("held")).join(F.broadcast(total)).select(
        F.lit(column).alias("filter_column"), F.coalesce("rows", F.lit(0)).cast("long").alias("rows"), "filter_values",
        "files", F.try_divide(F.col("held").cast("double"), F.col("files") * F.col("filter_values")).alias("mean_share"))


def clustered_retail_table(spark: SparkSession, root: str, rows_per_file: int = 5_000_000, min_files: int = 128,
                           path: str | None = None) -> DataFrame:
    """Stores the distinct retail lines for lookups by customer and by day, and reports how many files those read."""
    lines = settle(distinct_lines(read_table(spark, root, "retail_lines")), "distinct_lines")
    files = max(min_files, lines.count() // rows_per_file)
    table = write_clustered(lines, path or run_folder(spark, "clustered_lines"), ["id", "transaction_date"], files)
    return file_shares(table, "id").union(file_shares(table, "transaction_date"))
