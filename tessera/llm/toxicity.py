"""Toxicity by a chain of linear classifiers.

The categories are predicted one after another. Each model sees how often the most telling
word beginnings occur in a text, and the probabilities of the categories before it. While
fitting, those probabilities come from models that did not see the row (out of fold), so a
later model learns to trust them as far as they hold on new texts.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from tessera.llm.words import keys_and_texts, text_column
from tessera.sources.sinks import settle

WORD = re.compile(r"[^\W\d_]+")
STEM_LENGTHS = range(3, 9)
# A stem counts as present, repeated and frequent.
LEVELS = (1, 2, 4)


@dataclass(frozen=True)
class Chain:
    """Fitted models: the stems they look for and one row of weights per category."""

    categories: tuple[str, ...]
    stems: tuple[str, ...]
    weights: tuple[tuple[float, ...], ...]
    intercepts: tuple[float, ...]


def stems_of(text: str | None) -> set[str]:
    """Beginnings of the text's words, in lower case."""
    words = set(WORD.findall((text or "").lower()))
    return {word[:n] for word in words for n in STEM_LENGTHS if n <= len(word)}


def _matcher(stems: Sequence[str]):
    """A function giving the levels that each stem reaches in a text: stem * len(LEVELS) + level."""
    machine = ahocorasick.Automaton()
    for i, stem in enumerate(stems):
        machine.add_word(stem, (i, len(stem)))
    machine.make_automaton()

    def reached(text: str | None) -> list[int]:
        text = (text or "").lower()
        if not stems:
            return []
        counts: Counter[int] = Counter()
        for end, (i, length) in machine.iter(text):
            start = end - length + 1
            if not start or not WORD.match(text[start - 1]):
                counts[i] += 1
        return [i * len(LEVELS) + k for i, n in counts.items() for k, level in enumerate(LEVELS) if n >= level]
    return reached


def telling_stems(rows: DataFrame, categories: Sequence[str], per_category: int, min_docs: int = 3) -> list[str]:
    """Stems whose presence separates each category best, by the chi-squared statistic."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            docs: Counter[str] = Counter()
            marked: list[Counter[str]] = [Counter() for _ in categories]
            for text, *marks in zip(*batch.columns):
                stems = stems_of(text.as_py())
                docs.update(stems)
                for counter, mark in zip(marked, marks):
                    if mark.as_py():
                        counter.update(stems)
            yield pa.RecordBatch.from_arrays(
                [pa.array(list(docs), pa.string()), *[pa.array([c[s] for s in docs], pa.int64())
                                                      for c in [*marked, docs]]], ["stem", *categories, "docs"])

    schema = "stem string, " + ", ".join(f"`{c}` long" for c in [*categories, "docs"])
    counts = settle(rows.select("text", *categories).mapInArrow(count, schema).groupBy("stem").agg(
        *[F.sum(c).alias(c) for c in [*categories, "docs"]]).filter(F.col("docs") >= min_docs), "toxic_stems")
    totals = rows.agg(F.count("*"), *[F.sum(c) for c in categories]).first()
    chosen: dict[str, None] = {}
    for i, category in enumerate(categories):
        n, marked = float(totals[0]), float(totals[i + 1] or 0)
        a, docs = F.col(category).cast("double"), F.col("docs").cast("double")
        spread = docs * (n - docs) * marked * (n - marked)
        score = F.when(spread > 0, F.pow(a * n - docs * marked, F.lit(2.0)) / spread).otherwise(0.0)
        best = counts.select("stem", score.alias("score")).orderBy(F.desc("score"), "stem").limit(per_category)
        chosen.update(dict.fromkeys(r.stem for r in best.collect()))
    return list(chosen)


def fit_chain(docs: DataFrame, labels: DataFrame, categories: Sequence[str], text: str = "text",
              key: str = "doc_id", max_rows: int = 20_000, stems_per_category: int = 150,
              folds: int = 3) -> Chain:
    """Fits the chain on at most ``max_rows`` labelled documents, drawn by a hash of their key.

    ``labels`` has the key and a 0/1 column per category, in the order of the chain. Rows
    with a missing label, key or text are not used. Without labelled rows the models say
    0 for everything. The sample's features are small enough to be fitted on the driver.
    """
    usable = labels.select(F.col(key).alias("id"), *[F.col(c).cast("int").alias(c) for c in categories]).dropna()
    chosen = usable.orderBy(F.xxhash64("id"), "id").limit(max_rows)
    rows = settle(docs.select(F.col(key).alias("id"), F.col(text).alias("text")).join(
        settle(chosen, "toxic_labels"), "id").filter("text is not null"), "toxic_rows")
    stems = telling_stems(rows, categories, stems_per_category)
    if not stems:
        return Chain(tuple(categories), (), ((),) * len(categories), (float("-inf"),) * len(categories))
    width = len(stems) * len(LEVELS)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reached = _matcher(stems)
        for batch in batches:
            levels = pa.array([reached(t.as_py()) for t in batch.column(1)], pa.list_(pa.int32()))
            yield pa.RecordBatch.from_arrays([batch.column(0), levels, *batch.columns[2:]], names)

    names = ["fold", "levels", *categories]
    schema = "fold int, levels array<int>, " + ", ".join(f"`{c}` int" for c in categories)
    fold = F.pmod(F.xxhash64(F.lit("fold"), "id"), F.lit(folds)).cast("int")
    table = rows.select(fold, "text", *categories).mapInArrow(measure, schema).toArrow()
    part = table.column("fold").to_numpy()
    x = np.zeros((len(part), width + len(categories)), np.float32)
    for row, levels in enumerate(table.column("levels").to_pylist()):
        x[row, levels] = 1
    weights, intercepts = [], []
    for k, category in enumerate(categories):
        y = table.column(category).to_numpy().astype(np.float32)
        used = x[:, :width + k]
        fitted = fit_logistic(used, y)
        weights.append(tuple(fitted[:-1].tolist()))
        intercepts.append(float(fitted[-1]))
        for held in range(folds if k < len(categories) - 1 else 0):
            unseen = part == held
            w = fit_logistic(used[~unseen], y[~unseen]) if not unseen.all() else fitted
            x[unseen, width + k] = _sigmoid(used[unseen] @ w[:-1] + w[-1])
    return Chain(tuple(categories), tuple(stems), tuple(weights), tuple(intercepts))


def _sigmoid(z: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(z, -60, 60)))


def fit_logistic(x: np.ndarray, y: np.ndarray, penalty: float = 1e-3, steps: int = 600) -> np.ndarray:
    """Weights and intercept of a logistic regression, by accelerated gradient descent.

    Columns are scaled to unit deviation first, so that the penalty spares rare features.
    """
    n = max(1, len(x))
    spread = x.std(axis=0) if len(x) else np.zeros(x.shape[1], np.float32)
    scale = np.where(spread > 0, 1 / np.where(spread > 0, spread, 1), 0).astype(np.float32)
    x = x * scale
    probe = np.ones(x.shape[1] + 1, np.float32)
    size = 1.0
    for _ in range(10):  # the largest curvature sets the step
        ahead = x @ probe[:-1] + probe[-1]
        probe = np.append(ahead @ x, ahead.sum()) / n
        size = float(np.linalg.norm(probe)) or 1.0
        probe /= size
    rate = 1 / (0.3 * size + penalty)
    weights = np.zeros(x.shape[1] + 1, np.float32)
    before = weights
    for step in range(steps):
        ahead = weights + step / (step + 3) * (weights - before)
        error = _sigmoid(x @ ahead[:-1] + ahead[-1]) - y
        slope = np.append(error @ x / n + penalty * ahead[:-1], error.mean() if len(y) else 0.0)
        before, weights = weights, (ahead - rate * slope).astype(np.float32)
    return np.append(weights[:-1] * scale, weights[-1])


def score_texts(docs: DataFrame, chain: Chain, text: str = "text", key: str = "doc_id") -> DataFrame:
    """The key and one probability per category for every document, from its whole text.

    ``key`` may be a struct of whole rows, which come back as they are, and ``text`` a field of it. A missing or empty
    text gets what the models say of a text without any known stem. Repeated rows are
    scored alike; other columns are ignored.
    """
    size = len(chain.stems) * len(LEVELS)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reached = _matcher(chain.stems)
        base = np.array([w[:size] for w in chain.weights]).reshape(len(chain.categories), size)
        for batch in batches:
            sums = np.tile(np.array(chain.intercepts), (len(batch), 1))
            for row, value in enumerate(text_column(batch, key, text)):
                sums[row] += base[:, reached(value.as_py())].sum(axis=1)
            chances = np.zeros_like(sums)
            for k, w in enumerate(chain.weights):
                chances[:, k] = _sigmoid(sums[:, k] + chances[:, :k] @ np.array((*w[size:], *[0.0] * k)[:k]))
            yield pa.RecordBatch.from_arrays([batch.column(0), *map(pa.array, chances.T)],
                                             [key, *chain.categories])

    schema = StructType([docs.select(key).schema[0], *[StructField(c, DoubleType()) for c in chain.categories]])
    return keys_and_texts(docs, key, text).mapInArrow(score, schema)
