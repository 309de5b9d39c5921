"""Random strings: entropy against a plain version, keys of every kind of characters, and words.

All keys are drawn at random for the test.
"""

from __future__ import annotations

import math
import random
import string
import time
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tessera.llm.secrets import KINDS, find_secrets, peak_entropy

LOWER, UPPER, DIGITS = string.ascii_lowercase, string.ascii_uppercase, string.digits


def plain_peak(text, window=20):
    sums = [sum(n * math.log2(n) for n in Counter(text[i:i + window]).values()) for i in range(len(text) - window + 1)]
    return max((math.log2(window) - s / window for s in sums), default=0.0)


def flagged(spark, texts):
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    spans = {r.doc_id: r.secrets for r in find_secrets(docs).collect()}
    return [any(s.kind == KINDS.index("entropy") for s in spans[i]) for i in range(len(texts))]


def test_peak_entropy(spark):
    draw = random.Random(2)
    texts = ["".join(draw.choice((LOWER + DIGITS)[:k]) for _ in range(n)) for k in (1, 3, 16, 36) for n in (0, 5, 19, 20, 21, 90)]
    docs = spark.createDataFrame(list(enumerate(texts)), "n int, text string")
    for row in docs.select("text", peak_entropy(F.col("text")).alias("bits")).collect():
        assert row.bits == pytest.approx(plain_peak(row.text), abs=1e-9)


@pytest.mark.parametrize("letters", [LOWER + DIGITS, UPPER + "234567", LOWER, UPPER, LOWER + UPPER, LOWER + UPPER + DIGITS],
                         ids=["lower-digits", "base32", "lower", "upper", "letters", "mixed"])
def test_random_keys_are_found(spark, letters):
    draw = random.Random(3)
    keys = ["".join(draw.choice(letters) for _ in range(40)) for _ in range(100)]
    assert sum(flagged(spark, [f"use {k} here" for k in keys])) >= 85


def test_keys_with_slashes_are_found_and_paths_are_not(spark):
    draw = random.Random(4)
    keys = ["".join(draw.choice(LOWER + UPPER + DIGITS) for _ in range(40)) for _ in range(50)]
    assert sum(flagged(spark, [f"{k[:8]}/{k[9:17]}/{k[18:]}" for k in keys])) >= 48
    clean = ["/usr/local/share/applications/default/settings", "how-to-make-your-own-bread-at-home-in-2024",
             "getElementByIdFromDocumentOrNothing", "MAX_NUMBER_OF_OPEN_CONNECTIONS", "internationalization",
             "electroencephalographically", "Geschwindigkeitsbegrenzung", "src/main/java/org/sample/project/Main",
             "=" * 60, "123e4567-e89b-12d3-a456-426614174000", "", None]
    assert not any(flagged(spark, clean))


def test_very_long_strings(spark):
    draw = random.Random(6)
    image = "".join(draw.choice(LOWER + UPPER + DIGITS + "+/") for _ in range(40_000))
    flagged(spark, ["warm up"])
    start = time.monotonic()
    assert flagged(spark, [image]) == [True]
    assert time.monotonic() - start < 5
