"""Finding secrets in texts: known shapes, and strings too random to be words.

Positions count code points from 0, the end is exclusive. Everything is built from
Spark's own expressions and works row by row, so nothing is shuffled.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ASSIGN = r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS = r"AKIA[A-Z0-9]{14,}"  # 18 characters or more
HEX = r"[0-9a-f]{16,}"
KINDS = ("assign", "access", "hex", "entropy")
MIN_VALUE = 12

# Runs of the characters that keys are written in.
CANDIDATE = r"[A-Za-z0-9+/_=-]{20,}"
WINDOW = 20
# Bits per character above which a window counts as random, by the characters a string mixes; the
# first pattern that fits decides. Twenty random characters reach about 3.4 bits as hexadecimal digits,
# 3.7 as letters of one case, 3.8 with digits and 4.0 with both cases. Long compound words stay below 3.7.
THRESHOLDS = (
    (r"^[0-9A-Fa-f]+$", 3.0),
    (r"^([A-Z]?[a-z]+|[A-Z]+)$", 3.7),
    (r"^([^a-z]+|[^A-Z]+)$", 3.5),
    (r"", 3.6),
)
# Random-looking but public: UUIDs and placeholders.
ALLOWED = (r"^[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}$",
           r"(?i)example|placeholder|xxxx|0123456789|abcdefgh")
# Paths, slugs and identifiers fall into parts that look like words or short numbers.
BREAK = r"[^A-Za-z0-9]+|(?<=[a-z])(?=[A-Z])"
PART = r"^([A-Z]?[a-z]{1,14}|[A-Z]{2,14})?[0-9]{0,4}$"


def _found(text: Column, pattern: str, kind: str, keep: Column | None = None) -> Column:
    """Spans of the leftmost, non-overlapping matches of ``pattern``.

    The text is cut into pieces that each end with a match (the last with the text), so a
    match's position follows from the lengths of the pieces before it.
    """
    pieces = F.regexp_extract_all(text, F.lit(rf"(?s).*?(?:{pattern}|\z)"), F.lit(0))
    none = F.array().cast("array<struct<start:int,kind:int,end:int,value:string>>")

    def step(state: Column, piece: Column) -> Column:
        match = F.regexp_extract(piece, pattern, 0)
        end = state["at"] + F.length(piece)
        span = F.struct((end - F.length(match)).alias("start"), F.lit(KINDS.index(kind)).alias("kind"),
                        end.alias("end"), match.alias("value"))
        return F.struct(end.alias("at"), F.when(match != "", F.concat(state["spans"], F.array(span)))
                        .otherwise(state["spans"]).alias("spans"))

    start = F.struct(F.lit(0).alias("at"), none.alias("spans"))
    return F.when(text.rlike(pattern), F.aggregate(pieces, start, step, lambda s: s["spans"])).otherwise(none)


def known_secrets(text: Column) -> Column:
    """Assigned passwords and tokens, access keys and long hexadecimal strings, unsorted."""
    assigned = F.filter(_found(text, ASSIGN, "assign"),
                        lambda s: F.length(F.regexp_extract(s["value"], ASSIGN, 2)) >= MIN_VALUE)
    return F.concat(assigned, _found(text, ACCESS, "access"), _found(text, HEX, "hex"))


def peak_entropy(value: Column, window: int = WINDOW) -> Column:
    """The highest Shannon entropy, in bits per character, of any ``window`` characters; 0 if there are fewer.

    One pass keeps the last characters and the sum of ``n * log2(n)`` over their counts. A
    character that enters or leaves changes that sum by an amount that depends on its own
    count alone, so each step costs the same however long the string is.
    """
    weight = [n * math.log2(n) if n else 0.0 for n in range(window + 1)]
    gains = F.array(*[F.lit(weight[n + 1] - weight[n]) for n in range(window)])

    def gain(text: Column, char: Column) -> Column:
        return F.get(gains, F.length(text) - F.length(F.replace(text, char, F.lit(""))))

    def swap(last: Column, char: Column) -> Column:
        rest = F.substring(last, 2, window)
        return gain(rest, char) - gain(rest, F.substring(last, 1, 1))

    def move(state: Column, char: Column) -> Column:
        last, total, least = state["last"], state["sum"], state["least"]
        full = F.length(last) == window
        return F.struct(
            F.concat(F.when(full, F.substring(last, 2, window)).otherwise(last), char).alias("last"),
            (total + F.when(full, swap(last, char)).otherwise(gain(last, char))).alias("sum"),
            F.when(full, F.least(least, total)).otherwise(least).alias("least"))

    start = F.struct(F.lit("").alias("last"), F.lit(0.0).alias("sum"), F.lit(math.inf).alias("least"))
    # A step looks at the window before its character, so one more character ends the last window.
    chars = F.split(F.concat(value, F.lit("=")), "")
    peak = F.aggregate(chars, start, move, lambda s: F.lit(math.log2(window)) - s["least"] / window)
    return F.greatest(peak, F.lit(0.0))


def looks_like_words(value: Column) -> Column:
    """Whether every part of a path, slug or identifier is a word or a short number."""
    return F.forall(F.split(value, BREAK), lambda part: part.rlike(PART))


def random_strings(text: Column, allowed: Sequence[str] = ALLOWED) -> Column:
    """Candidate strings whose entropy is above the threshold of their characters."""
    def suspicious(span: Column) -> Column:
        value = span["value"]
        public = looks_like_words(value)
        for pattern in allowed:
            public = public | value.rlike(pattern)
        plain = F.regexp_replace(value, "[^A-Za-z0-9]", "")
        limit = F.when(F.lit(False), F.lit(0.0))
        for pattern, bits in THRESHOLDS:
            limit = limit.when(plain.rlike(pattern), F.lit(bits))
        return F.when(public, F.lit(False)).otherwise(peak_entropy(value) >= limit)

    return F.filter(_found(text, CANDIDATE, "entropy"), suspicious)


def find_secrets(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with ``secrets``: the spans of each text as (start, kind, end, value), by start and kind.

    ``kind`` is a position in ``KINDS``. Random strings that overlap a known secret are
    left out. A missing or empty text has none, an empty table gives none; texts count whole,
    whatever their length; repeated texts give equal results; an existing column of the name
    ``secrets`` is replaced.
    """
    value = F.coalesce(F.col(text), F.lit(""))
    found = docs.withColumn("secrets", F.struct(known_secrets(value).alias("known"),
                                                random_strings(value).alias("random")))
    known = F.col("secrets.known")
    extra = F.filter(F.col("secrets.random"), lambda r: ~F.exists(
        known, lambda k: (k["start"] < r["end"]) & (r["start"] < k["end"])))
    return found.withColumn("secrets", F.sort_array(F.concat(known, extra)))


def span_text(spans: Column) -> Column:
    """``kind:start:end`` of each span, joined by commas."""
    names = F.array(*[F.lit(k) for k in KINDS])
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", F.get(names, s["kind"]), s["start"].cast("string"), s["end"].cast("string"))), ",")
