"""Splitting texts into words and hashing word runs, a batch of texts at a time."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame

_LOWER = bytes.maketrans(bytes(range(65, 91)), bytes(range(97, 123)))
# Letters, digits and everything beyond ASCII stay; the rest separates words.
_WORD_BYTES = bytes(b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256))
_LETTERS = _LOWER.translate(_WORD_BYTES)
_FACTOR = np.uint64(0x9E3779B97F4A7C15)


def keys_and_texts(docs: DataFrame, key: str, text: str) -> DataFrame:
    """The columns that ``text_column`` needs. A text inside the key, as in ``row.text``, is not sent a second time."""
    return docs.select(key) if text.startswith(f"{key}.") else docs.select(key, text)


def text_column(batch: pa.RecordBatch, key: str, text: str) -> pa.Array:
    """The texts of a batch of ``keys_and_texts``."""
    return batch.column(0).field(text[len(key) + 1:]) if text.startswith(f"{key}.") else batch.column(1)


def spaced_words(text: str | None) -> list[bytes]:
    """Words between ASCII white space, A-Z lower-cased."""
    return (text or "").encode("utf-8", "replace").translate(_LOWER).split()


def plain_words(text: str | None) -> list[bytes]:
    """Runs of letters, digits and non-ASCII characters, A-Z lower-cased."""
    return (text or "").encode("utf-8", "replace").translate(_LETTERS).split()


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the finalizer of splitmix64)."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def shingles(words: Sequence[bytes], size: int) -> np.ndarray:
    """Sorted distinct 64-bit hashes of all runs of ``size`` words.

    Fewer words form one run; no words form none.
    """
    if not words:
        return np.empty(0, np.uint64)
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    runs = max(1, len(words) - size + 1)
    total = np.zeros(runs, np.uint64)
    for i in range(min(size, len(words))):
        total = mix(total * _FACTOR + hashes[i:i + runs])
    return np.unique(total)
