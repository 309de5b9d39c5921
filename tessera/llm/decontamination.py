"""Finding benchmark passages in training texts.

A benchmark item is searched as all its runs of ``window`` words. Each shard of documents
is indexed once and all runs are searched in it together. Words that no item uses separate
the indexed stretches, and stretches shorter than every run are left out: no occurrence can
lie there.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

from tessera.llm.fm_index import FMIndex
from tessera.llm.stages import new_file, stored_file
from tessera.llm.words import keys_and_texts, plain_words, text_column
from tessera.session import run_folder
from tessera.sources.sinks import settle

_SHARD_WORDS = 500_000
_BLOCK_BYTES = 16 << 20


@dataclass
class Phrases:
    """Distinct word runs of some items: numbered words, one padded row per run, and the items of each run."""

    words: dict[bytes, int]
    runs: np.ndarray
    lengths: np.ndarray
    items: list[list[str]]


def phrases_of(items: list[tuple[str | None, str | None]], window: int) -> Phrases:
    """All runs of ``window`` words of (id, text) items; a shorter item is one run."""
    words: dict[bytes, int] = {}
    runs: dict[tuple[int, ...], set[str | None]] = {}
    for item, text in items:
        numbers = [words.setdefault(w, len(words) + 1) for w in plain_words(text)]
        for start in range(max(1, len(numbers) - window + 1) if numbers else 0):
            runs.setdefault(tuple(numbers[start:start + window]), set()).add(item)
    table = np.zeros((len(runs), window), np.int64)
    for row, run in enumerate(runs):
        table[row, :len(run)] = run
    return Phrases(words, table, np.array([len(r) for r in runs], np.int64),
                   [sorted(i for i in found if i is not None) for found in runs.values()])


def occurrences(docs: list[list[bytes]], phrases: Phrases) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Every occurrence of every run: document, first word, words, run."""
    none = np.empty(0, np.int64)
    if not len(phrases.runs):
        return none, none, none, none
    other = len(phrases.words) + 1
    sizes = np.array([len(d) + 1 for d in docs])
    starts = np.cumsum(sizes) - sizes
    text = np.full(sizes.sum(), other, np.int64)
    for start, doc in zip(starts, docs):
        text[start:start + len(doc)] = [phrases.words.get(word, other) for word in doc]
    # Stretches of known words, each followed by one separator.
    known = np.concatenate([[False], text != other])
    edges = np.flatnonzero(known[1:] != known[:-1])
    first, end = edges[::2], edges[1::2]
    long = end - first >= phrases.lengths.min()
    mark = np.zeros(len(text) + 2, np.int32)
    np.add.at(mark, first[long], 1)
    np.add.at(mark, end[long] + 1, -1)
    kept = np.flatnonzero(np.cumsum(mark)[:len(text)] > 0)
    if not len(kept):
        return none, none, none, none
    index = FMIndex(text[kept])
    low, high = index.search(phrases.runs, phrases.lengths)
    counts = np.maximum(high - low, 0)
    run = np.repeat(np.arange(len(counts)), counts)
    rows = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts) + low[run]
    place = kept[index.locate(rows)]
    doc = np.searchsorted(starts, place, side="right") - 1
    return doc, place - starts[doc], phrases.lengths[run], run


def _merged(flags: np.ndarray) -> list[dict[str, int]]:
    edges = np.flatnonzero(np.diff(np.concatenate([[0], flags, [0]])))
    return [{"start": int(a), "end": int(b)} for a, b in zip(edges[::2], edges[1::2])]


def _stored_phrases(items: DataFrame, window: int) -> list[str]:
    """The runs of all items in files of bounded size; tasks read one file at a time."""
    folder = run_folder(items.sparkSession, "phrases")
    total = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = total // _BLOCK_BYTES + 1
    files = []
    for block in range(blocks):
        part = items.filter(F.pmod(F.xxhash64("item", "text"), F.lit(blocks)) == block) if blocks > 1 else items
        with new_file(folder, ".phrases") as (uri, out):
            out.write(pickle.dumps(phrases_of([tuple(r) for r in part.collect()], window)))
        files.append(uri)
    return files


def find_passages(docs: DataFrame, benchmark: DataFrame, window: int = 10, text: str = "text", key: str = "doc_id",
                  item: str = "item_id") -> DataFrame:
    """Benchmark passages per document: key, n_words, spans to remove, items.

    ``spans`` are merged runs of word numbers (``start``, exclusive ``end``) that lie in an
    occurrence, and ``items`` the sorted ids, as text, of the items that occur. ``key`` may be a struct
    of whole rows, which come back as they are, and ``text`` a field of it. Words are runs of letters, digits and non-ASCII characters without regard to the case of A-Z. A
    missing or empty text has no words, and a missing or empty item is found nowhere; an
    item without an id marks words but is not listed. Repeated rows give equal results; an
    empty benchmark leaves all documents clean.
    """
    items = settle(benchmark.select(F.col(item).cast("string").alias("item"), F.col(text.split(".")[-1]).alias("text"))
                   .filter("text is not null"), "benchmark_items")
    files = _stored_phrases(items, window)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        loaded: dict[str, Phrases] = {}

        def phrases(uri: str) -> Phrases:
            if uri not in loaded:
                loaded.clear()
                with stored_file(uri) as file:
                    loaded[uri] = pickle.loads(file.read())
            return loaded[uri]

        def shard(keys: pa.Array, docs_: list[list[bytes]]) -> pa.RecordBatch:
            hit = {}
            found: dict[int, set[str]] = {}
            for uri in files:
                known = phrases(uri)
                doc, start, length, run = occurrences(docs_, known)
                for d, s, n in zip(doc.tolist(), start.tolist(), length.tolist()):
                    hit.setdefault(d, np.zeros(len(docs_[d]), np.int8))[s:s + n] = 1
                for d, r in set(zip(doc.tolist(), run.tolist())):
                    found.setdefault(d, set()).update(known.items[r])
            spans = [_merged(hit[d]) if d in hit else [] for d in range(len(docs_))]
            return pa.RecordBatch.from_arrays(
                [keys, pa.array([len(d) for d in docs_], pa.int64()),
                 pa.array(spans, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))),
                 pa.array([sorted(found.get(d, ())) for d in range(len(docs_))], pa.list_(pa.string()))],
                [key, "n_words", "spans", "items"])

        for batch in batches:
            first, held, size = 0, [], 0
            for row, value in enumerate(text_column(batch, key, text)):
                held.append(plain_words(value.as_py()))
                size += len(held[-1])
                if size >= _SHARD_WORDS or row == len(batch) - 1:
                    yield shard(batch.column(0).slice(first, len(held)), held)
                    first, held, size = row + 1, [], 0

    spans = StructType([StructField("start", LongType()), StructField("end", LongType())])
    schema = StructType([docs.select(key).schema[0], StructField("n_words", LongType()),
                         StructField("spans", ArrayType(spans)), StructField("items", ArrayType(StringType()))])
    return keys_and_texts(docs, key, text).mapInArrow(scan, schema)
