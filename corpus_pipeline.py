"""From raw documents to training tokens in five stages.

Each stage takes the documents that the one before it left and the folder of tables. All but
the last return documents with the same columns.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm import jobs
from tessera.llm.decontamination import find_passages
from tessera.llm.mixing import mix_sources
from tessera.llm.near_duplicates import near_duplicates
from tessera.llm.toxicity import score_texts
from tessera.sources.sinks import settle
from tessera.sources.tables import read_table

# Documents that share so much of their five-word runs are copies of each other.
SIMILAR_PERCENT = 80


def _with_rows(docs: DataFrame) -> DataFrame:
    """Whole rows as one column, so that an operator can hand them on whatever their columns are called."""
    return docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"))


def drop_toxic(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that the toxicity chain does not reject."""
    chain = jobs.fit_toxicity(docs, read_table(spark, root, "labels"))
    scores = score_texts(_with_rows(docs), chain, text="row.text", key="row")
    return scores.filter(F.col("toxic") < jobs.TOXIC_FROM).select("row.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each group of near duplicates, and one row of each document that is repeated.

    Rows are told apart by a stored number, as one id may come with different texts, which all
    stay. Rows without an id are kept.
    """
    rows = settle(_with_rows(docs).withColumn("number", F.monotonically_increasing_id()), "numbered_documents")
    numbered = F.when(F.col("row.doc_id").isNotNull(), F.col("number")).alias("number")
    groups = settle(near_duplicates(rows.select(numbered, "row.text"), key="number", percent=SIMILAR_PERCENT), "groups")
    # Texts without words are near nothing; of these, a repeated id stays once.
    blank = rows.select("number", "row.doc_id").join(groups.filter("n_shingles = 0").select("number"), "number")
    again = blank.join(blank.groupBy("doc_id").agg(F.min("number").alias("first")), "doc_id").filter("number > first")
    extra = groups.filter("not kept").select("number").union(again.select("number"))
    return rows.join(extra, "number", "left_anti").select("row.*")


def drop_contaminated(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents without any passage of a benchmark item."""
    found = find_passages(_with_rows(docs), read_table(spark, root, "benchmark"), text="row.text", key="row")
    return found.filter(F.size("spans") == 0).select("row.*")


def repeat_by_weight(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Every document as often as the mix of its source takes it; some not at all."""
    times = mix_sources(docs).filter("repeats > 0").groupBy("doc_id").agg(F.first("repeats").alias("repeats"))
    copies = docs.alias("d").join(times.alias("t"), F.col("d.doc_id").eqNullSafe(F.col("t.doc_id")))
    rows = F.struct(*[F.col(f"d.`{c}`") for c in docs.columns]).alias("row")
    return copies.select(rows, F.explode(F.sequence(F.lit(1), F.col("t.repeats")))).select("row.*")


def write_tokens(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Place, length and checksum of each document's tokens in the token files."""
    return jobs.token_digests(docs)


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("benchmark_decontamination", drop_contaminated),
    ("source_mix", repeat_by_weight),
    ("token_files", write_tokens),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Applies all stages to the ``documents`` table; each result is stored before the next stage reads it."""
    docs = read_table(spark, root, "documents")
    for name, stage in STAGES:
        docs = settle(stage(spark, docs, root), f"corpus_{name}")
    return docs
