"""Text quality by a generalised additive model with pairwise interactions.

Each feature of a text has a table with one addend per bin of its values, and so have the
pairs of features that say more together than apart. Boosting goes round the features and
fits a shallow tree to what is still unexplained, a small step at a time; the trees of a
feature add up to its table. A score is a sum of table entries, so its reasons can be read.
"""

from __future__ import annotations

import itertools
from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from tessera.sources.sinks import settle

FEATURES = ("bytes", "words", "word_length", "lower", "upper", "digits", "spaces", "line_breaks", "stops_commas",
            "marks", "beyond_ascii", "different_words", "top_word", "different_lines", "marked_words")
_BYTE_GROUPS = {"lower": range(97, 123), "upper": range(65, 91), "digits": range(48, 58), "spaces": (9, 13, 32),
                "line_breaks": (10,), "stops_commas": (44, 46), "beyond_ascii": range(128, 256)}


def features_of(text: str | None) -> list[float]:
    """The text's value for each of FEATURES: two lengths (logarithms), a mean and shares. A missing text is empty."""
    data = (text or "").encode("utf-8", "replace")
    size, words = max(1, len(data)), data.split()
    bytes_seen = np.bincount(np.frombuffer(data, np.uint8), minlength=256)
    shares = {name: float(bytes_seen[list(group)].sum()) / size for name, group in _BYTE_GROUPS.items()}
    shares["marks"] = (1.0 - sum(shares.values())) if data else 0.0
    counts = Counter(words)
    n, lines = max(1, len(words)), [line for line in data.split(b"\n") if line]
    plain = data.translate(None, b".,;:?'\"()-").split()
    return [float(np.log1p(len(data))), float(np.log1p(len(words))), sum(map(len, words)) / n,
            *[shares[f] for f in FEATURES[3:11]], len(counts) / n, max(counts.values(), default=0) / n,
            len(set(lines)) / max(1, len(lines)), sum(not w[-1:].isalnum() and w[-1] < 128 for w in plain) / n]


@dataclass(frozen=True)
class AdditiveModel:
    """Bin edges and table of each feature, tables of feature pairs, and the sum that every text starts from."""

    start: float
    edges: tuple[np.ndarray, ...]
    tables: tuple[np.ndarray, ...]
    pairs: tuple[tuple[int, int, np.ndarray], ...]

    def bins(self, values: np.ndarray) -> np.ndarray:
        """The bin of each value, one row per feature."""
        return np.array([np.searchsorted(e, column, "right") for e, column in zip(self.edges, values.T)])

    def score(self, values: np.ndarray) -> np.ndarray:
        """The probability of each row of feature values."""
        bins = self.bins(values)
        total = np.full(len(values), self.start)
        for table, place in zip(self.tables, bins):
            total += table[place]
        for a, b, table in self.pairs:
            total += table[bins[a], bins[b]]
        return _sigmoid(total)


def _sigmoid(z: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(z, -60, 60)))


def _gain(slope: np.ndarray, curve: np.ndarray) -> np.ndarray:
    """What a leaf with these sums of the loss's first and second derivatives takes off the loss, twice."""
    return slope * slope / (curve + 1)


def line_tree(slope: np.ndarray, curve: np.ndarray, depth: int = 2) -> np.ndarray:
    """The step of each bin of one feature by a tree of at most ``depth`` cuts in a row."""
    s, c = slope.cumsum(), curve.cumsum()
    gains = _gain(s[:-1], c[:-1]) + _gain(s[-1] - s[:-1], c[-1] - c[:-1]) - _gain(s[-1], c[-1])
    if not depth or not len(gains) or gains.max() <= 1e-9:
        return np.full(len(slope), s[-1] / (c[-1] + 1))
    cut = int(gains.argmax()) + 1
    return np.concatenate([line_tree(slope[:cut], curve[:cut], depth - 1),
                           line_tree(slope[cut:], curve[cut:], depth - 1)])


def plane_tree(slope: np.ndarray, curve: np.ndarray) -> np.ndarray:
    """The step of each pair of bins by one cut per feature, chosen together: neither need help alone."""
    def quarters(sums: np.ndarray) -> np.ndarray:
        low = sums.cumsum(0).cumsum(1)
        below, left, total = low[:, -1:], low[-1:], low[-1, -1]
        return np.array([low, below - low, left - low, total - below - left + low])

    s, c = quarters(slope), quarters(curve)
    i, j = np.unravel_index(_gain(s, c).sum(0).argmax(), slope.shape)
    leaves = (s[:, i, j] / (c[:, i, j] + 1)).reshape(2, 2)
    rows, columns = (np.arange(n) > cut for n, cut in zip(slope.shape, (i, j)))
    return leaves[rows.astype(int)[:, None], columns.astype(int)]


def boost_tables(values: np.ndarray, y: np.ndarray, max_bins: int = 32, rounds: int = 150, pairs: int = 10,
                 rate: float = 0.1) -> AdditiveModel:
    """Fits the tables to rows of feature values and their marks (0 or 1), single features first."""
    edges = tuple(np.unique(np.quantile(column, np.linspace(0, 1, max_bins + 1)[1:-1])) for column in values.T)
    usual = (y.sum() + 1) / (len(y) + 2)
    start = float(np.log(usual / (1 - usual)))
    empty = AdditiveModel(start, edges, (), ())
    bins, sizes = empty.bins(values), [len(e) + 1 for e in edges]
    total = np.full(len(y), start)

    def sums(place: np.ndarray, shape: tuple[int, ...]) -> tuple[np.ndarray, np.ndarray]:
        chance, cells = _sigmoid(total), int(np.prod(shape))
        return tuple(np.bincount(place, w, cells).reshape(shape) for w in (y - chance, chance * (1 - chance)))

    def cycle(tree: Callable, places: list[np.ndarray], shapes: list[tuple[int, ...]]) -> list[np.ndarray]:
        tables = [np.zeros(shape) for shape in shapes]
        for _ in range(rounds):
            for table, place in zip(tables, places):
                step = rate * tree(*sums(place, table.shape))
                table += step
                total[:] += step.ravel()[place]
        return tables

    tables = cycle(line_tree, list(bins), [(n,) for n in sizes])
    # The pairs whose joint tree explains most of what the single features leave.
    found = []
    for a, b in itertools.combinations(range(len(sizes)), 2):
        place, shape = bins[a] * sizes[b] + bins[b], (sizes[a], sizes[b])
        slope, curve = sums(place, shape)
        step = plane_tree(slope, curve)
        found.append((float((slope * step - curve * step * step / 2).sum()), a, b, place, shape))
    found = sorted(found, key=lambda f: -f[0])[:pairs]
    joint = cycle(plane_tree, [f[3] for f in found], [f[4] for f in found])
    return AdditiveModel(start, edges, tuple(tables), tuple((f[1], f[2], t) for f, t in zip(found, joint)))


def _measure(docs: DataFrame, text: str) -> DataFrame:
    """The features of every text in place of the text."""
    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = pa.array([features_of(t.as_py()) for t in batch.column(text)], pa.list_(pa.float64()))
            yield batch.set_column(batch.schema.get_field_index(text), "features", values)

    schema = ", ".join("features array<double>" if f.name == text else f"`{f.name}` {f.dataType.simpleString()}"
                       for f in docs.schema)
    return docs.mapInArrow(measure, schema)


def fit_quality(docs: DataFrame, labels: DataFrame, label: str = "quality", text: str = "text",
                key: str = "doc_id", max_rows: int = 20_000) -> AdditiveModel:
    """Fits the model on at most ``max_rows`` labelled documents, drawn by a hash of their key.

    Labels are 0 or 1. Rows with a missing label or key are not used. Without labelled rows every text
    scores 0.5. The sample's features, not its texts, are fitted on the driver.
    """
    usable = labels.select(F.col(key).alias("id"), F.col(label).cast("int").alias("label")).dropna()
    chosen = settle(usable.orderBy(F.xxhash64("id"), "id").limit(max_rows), "quality_labels")
    rows = docs.select(F.col(key).alias("id"), F.col(text).alias("text")).join(chosen, "id").select("text", "label")
    table = _measure(rows, "text").toArrow()
    values = np.array(table.column("features").to_pylist(), float).reshape(-1, len(FEATURES))
    y = table.column("label").to_numpy().astype(float)
    # Rows arrive in any order; sorted ones make reruns agree to the last digit.
    order = np.lexsort([*values.T, y])
    if not len(y):
        return AdditiveModel(0.0, (), (), ())
    return boost_tables(values[order], y[order])


def score_quality(docs: DataFrame, model: AdditiveModel, text: str = "text", key: str = "doc_id") -> DataFrame:
    """The key and the score (0 to 1) of every document's whole text.

    Missing and empty texts are scored like any other, and repeated rows alike; other columns are ignored.
    """
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = np.array([features_of(t.as_py()) for t in batch.column(1)], float).reshape(-1, len(FEATURES))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(model.score(values))], [key, "score"])

    return docs.select(key, text).mapInArrow(score, StructType([
        docs.select(key).schema[0], StructField("score", DoubleType())]))
