"""Exact top-k search by inner product, reading postings in the order of their impact.

A block of vectors is indexed as segments: all components whose size falls on the same
quantised level, whatever their dimension. Search adds the segments to the scores from the
highest level down. After each segment, the length of what is left of a vector bounds how
far its score can still move; the search stops when few vectors can still be among a
query's best, and rescores exactly those.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.session import run_folder
from tessera.sources.sinks import settle

LEVELS = 8
_QUERY_BLOCK = 2048
_ROWS = 8192
# Whole numbers up to here are exact in floating point.
_EXACT = 2.0 ** 53


def whole_components(vector: str | Column, scale: int) -> Column:
    """``floor(scale * x)`` of each component, as doubles."""
    return F.transform(vector, lambda x: F.floor(x.cast("double") * scale).cast("double"))


def usable(vector: str) -> Column:
    """Whether a vector is there and all its components are finite numbers."""
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.coalesce(F.col(vector).isNotNull() & ~bad, F.lit(False))


def _matrix(lists: pa.Array, width: int = 0) -> np.ndarray:
    """Vectors as rows; missing trailing components count as 0."""
    lengths = np.diff(lists.offsets.to_numpy())
    values = lists.flatten().to_numpy(zero_copy_only=False)
    out = np.zeros((len(lists), max(width, int(lengths.max(initial=0)))))
    rows = np.repeat(np.arange(len(lists)), lengths)
    out[rows, np.arange(len(values)) - np.repeat(np.cumsum(lengths) - lengths, lengths)] = values
    return out


class ImpactIndex:
    """Vectors of whole numbers with rising ids, as segments of falling impact."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray) -> None:
        order = np.argsort(ids, kind="stable")
        self.ids, self.vectors = ids[order], vectors[order]
        size = np.abs(self.vectors)
        top = size.max(initial=0.0) or 1.0
        self.level = np.minimum((size / top * LEVELS).astype(np.int8), LEVELS - 1)
        squares = self.vectors ** 2
        self.left = [np.sqrt(np.where(self.level < level, squares, 0.0).sum(axis=1)) for level in range(LEVELS)]

    def _scores(self, rows: np.ndarray, query: np.ndarray) -> np.ndarray:
        vectors = self.vectors[rows]
        if np.abs(vectors).max(initial=0.0) * np.abs(query).max(initial=0.0) * max(1, len(query)) < _EXACT:
            return (vectors @ query).astype(np.int64)
        whole = [int(q) for q in query]
        exact = [sum(int(x) * q for x, q in zip(row, whole)) for row in vectors]
        return np.array([max(-2 ** 63, min(2 ** 63 - 1, s)) for s in exact], np.int64)

    def search(self, query_ids: np.ndarray, queries: np.ndarray, k: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Per query its id and the ids and scores of its ``k`` best other vectors, equal scores by id."""
        n = len(self.ids)
        scores = np.zeros((len(queries), n))
        lengths = np.sqrt((queries ** 2).sum(axis=1))
        wanted = min(n, k)
        own = self.ids == query_ids[:, None]
        for level in reversed(range(LEVELS)):
            segment = np.where(self.level == level, self.vectors, 0.0)
            scores += queries @ segment.T
            # The bound also covers rounding in the sums.
            reach = np.outer(lengths, self.left[level] * (1 + 1e-9)) + 1e-9 * np.abs(scores) + 1
            floor = np.partition(np.where(own, -np.inf, scores - reach), n - wanted, axis=1)[:, n - wanted]
            possible = (scores + reach >= floor[:, None]) & ~own
            if level == 0 or possible.sum() <= len(queries) * max(8 * k, n // 50):
                break
        for row, query in enumerate(queries):
            rows = np.flatnonzero(possible[row])
            exact = self._scores(rows, query)
            best = np.argsort(-exact.astype(np.float64) if not len(exact) or np.abs(exact).max() < _EXACT
                              else np.array([-int(x) for x in exact], object), kind="stable")[:k]
            yield int(query_ids[row]), self.ids[rows[best]], exact[best]


def top_k(vectors: DataFrame, queries: DataFrame, k: int = 10, scale: int = 1024, vector: str = "embedding",
          key: str = "vec_id") -> DataFrame:
    """Each query's ``k`` vectors with the highest inner product: query_id, rank, key, score.

    Components are scaled and rounded down to whole numbers first, so scores are exact.
    A query never finds rows with its own key; equal scores go to the smaller key. Vectors
    that are missing, or hold a missing or non-finite component, take no part, nor do rows
    without a key; shorter vectors count as if filled with zeros. Rows that repeat a key
    count once. Queries are searched in blocks of bounded size, each against all vectors.
    """
    spark = vectors.sparkSession

    def prepared(rows: DataFrame) -> DataFrame:
        return rows.filter(usable(vector) & F.col(key).isNotNull()).select(
            F.col(key).cast("long").alias("id"), whole_components(vector, scale).alias("x")).groupBy("id").agg(
            F.min("x").alias("x"))

    asked = settle(prepared(queries), "search_queries")
    stored = settle(prepared(vectors), "search_vectors")
    blocks = asked.count() // _QUERY_BLOCK + 1
    folder = run_folder(spark, "search_results")
    schema = "query_id long, id long, score long"
    for block in range(blocks):
        part = asked.filter(F.pmod(F.xxhash64("id"), F.lit(blocks)) == block).toArrow()
        query_ids = part.column("id").to_numpy()
        query_rows = _matrix(part.column("x").combine_chunks())

        def search(batches: Iterator[pa.RecordBatch], query_ids=query_ids,
                   query_rows=query_rows) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for first in range(0, len(batch) if len(query_ids) else 0, _ROWS):
                    rows = batch.slice(first, _ROWS)
                    data = _matrix(rows.column("x"), query_rows.shape[1])
                    asked_ = np.pad(query_rows, ((0, 0), (0, data.shape[1] - query_rows.shape[1])))
                    index = ImpactIndex(rows.column("id").to_numpy(), data)
                    for start in range(0, len(query_ids), 256):
                        found = list(index.search(query_ids[start:start + 256], asked_[start:start + 256], k))
                        yield pa.RecordBatch.from_arrays(
                            [pa.array(np.repeat([f[0] for f in found], [len(f[1]) for f in found]), pa.int64()),
                             pa.array(np.concatenate([f[1] for f in found]), pa.int64()),
                             pa.array(np.concatenate([f[2] for f in found]), pa.int64())], ["query_id", "id", "score"])

        stored.mapInArrow(search, schema).write.mode("append").parquet(folder)
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return (spark.read.schema(schema).parquet(folder).withColumn("rank", F.row_number().over(best))
            .filter(F.col("rank") <= k).select("query_id", "rank", F.col("id").alias(key), "score"))
