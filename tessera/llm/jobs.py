"""The operators applied to the tables of a folder.

Every job takes ``(spark, root)``, where ``root`` holds ``<table>.parquet``, and works on
all rows and whole texts of its tables.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm import (archives, decontamination, html_text, impact_index, mixing, near_duplicates, secrets,
                         source_audit, text_quality, token_files, toxicity, url_filter)
from tessera.session import run_folder
from tessera.sources.tables import read_table

# Verdicts known in advance, as host/path prefixes.
URL_RULES = [("allow", "com/"), ("block", "example.com/en/"), ("allow", "www.example.com/en/"),
             ("block", "net/es/"), ("block", "net/fr/")]
TOXIC_FROM = 0.5
GOOD_FROM = 0.7
TOKENIZER = "byte_bpe_50k.json"
END_ID = 2


def fit_toxicity(docs: DataFrame, labels: DataFrame) -> toxicity.Chain:
    """The chain over the two marks that labellers give a document: low quality, then toxic."""
    marks = labels.select("doc_id", (F.col("quality") == 0).cast("int").alias("low_quality"), "toxic")
    return toxicity.fit_chain(docs, marks, ["low_quality", "toxic"])


def toxic_scores(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Per document: doc_id, low_quality, toxic (probabilities) and rejected."""
    scores = toxicity.score_texts(docs, fit_toxicity(docs, labels))
    return scores.withColumn("rejected", F.col("toxic") >= TOXIC_FROM)


def toxic_documents(spark: SparkSession, root: str) -> DataFrame:
    """Probability of low quality and of toxicity for every document, and whether it is rejected."""
    return toxic_scores(read_table(spark, root, "documents"), read_table(spark, root, "labels"))


def near_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents with nearly the same text, and the one of each group to keep."""
    return near_duplicates.near_duplicates(read_table(spark, root, "documents"))


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """Every page as its record says after a round trip through compressed WARC archives."""
    return archives.archive_round_trip(read_table(spark, root, "pages")).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def benchmark_passages(spark: SparkSession, root: str) -> DataFrame:
    """How many words of each document lie in passages of benchmark items, and which items."""
    found = decontamination.find_passages(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))
    hit = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return found.select("doc_id", "n_words", hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"),
                        (F.size("spans") > 0).alias("contaminated"))


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """How many words of each document a mix by source weights 1, 2, 3 takes."""
    mix = mixing.mix_sources(read_table(spark, root, "documents"))
    return mix.select("doc_id", "size", "source_size", "target", (F.col("repeats") * F.col("size")).alias("taken"))


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The ten best matches of every hundredth vector among all others, by exact inner product."""
    vectors = read_table(spark, root, "embeddings")
    return impact_index.top_k(vectors, vectors.filter(F.col("vec_id") % 100 == 0))


def judged_urls(spark: SparkSession, root: str) -> DataFrame:
    """Every page's host, path, rule and verdict."""
    return url_filter.judge_urls(read_table(spark, root, "pages"), URL_RULES)


def tokenizer_text(folder: str | None = None) -> str:
    """The definition of the corpus tokenizer, from ``folder`` or the one TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], TOKENIZER), encoding="utf-8") as file:
        return file.read()


def token_digests(docs: DataFrame) -> DataFrame:
    """Writes the documents' token files and reads them back: doc_id, start, n_tokens, ids_crc32."""
    folder = run_folder(docs.sparkSession, "tokens")
    return token_files.read_token_files(token_files.write_token_files(docs, tokenizer_text(), folder, END_ID))


def tokenized_documents(spark: SparkSession, root: str) -> DataFrame:
    """Place, length and checksum of every document's token ids, as read back from the token files."""
    return token_digests(read_table(spark, root, "documents"))


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """The main text of every page and its length in characters."""
    return html_text.main_text(read_table(spark, root, "pages")).withColumn(
        "n_chars", F.char_length("text").cast("long"))


def secret_report(spark: SparkSession, root: str) -> DataFrame:
    """Secrets found in every document: counts per kind, a digest of the known shapes and all spans."""
    found = secrets.find_secrets(read_table(spark, root, "documents").select("doc_id", "text"))

    def count(kind: str) -> Column:
        return F.size(F.filter("secrets", lambda s: s["kind"] == secrets.KINDS.index(kind))).cast("long").alias(
            f"n_{kind}")

    known = F.filter("secrets", lambda s: s["kind"] != secrets.KINDS.index("entropy"))
    return found.select("doc_id", count("assign"), count("access"), count("hex"),
                        F.sha2(secrets.span_text(known).cast("binary"), 256).alias("base_sha256"),
                        secrets.span_text(F.col("secrets")).alias("spans"))


def source_differences(spark: SparkSession, root: str) -> DataFrame:
    """How far the sources of each language differ in wording, and the terms that mark each source."""
    return source_audit.audit_sources(read_table(spark, root, "documents"))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality score of every document; a quarter of the labels, chosen by a checksum, is held out for testing."""
    fold = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % 4
    docs, labels = read_table(spark, root, "documents"), read_table(spark, root, "labels")
    scores = text_quality.score_quality(docs, text_quality.fit_quality(docs, labels.filter(fold != 2)))
    return scores.select("doc_id", (fold == 2).alias("held_out"), "score",
                         (F.col("score") >= GOOD_FROM).cast("int").alias("predicted"))
