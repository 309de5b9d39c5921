"""Spelling variants of a corpus's words, found with an index of grams of different lengths.

A gram is a piece of a word between two marks for its ends. A piece that many words share is
extended letter by letter until few do, so that the words listed under a gram stay few. An
edit can only touch the grams around it; the fewest that any single edit leaves of a word is
how many it must share with each of its neighbours.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Mapping

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.sources.sinks import settle

SHORTEST, LONGEST = 2, 8
# Latin-1 letters, A-Z lower-cased; everything else separates words. U+00D7 and U+00F7 count as letters.
_LETTERS = bytes(b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b >= 192 else 32 for b in range(256))


def letter_runs(text: str | None) -> list[bytes]:
    """Runs of the letters A-Z and U+00C0 to U+00FF in Latin-1, A-Z lower-cased."""
    return (text or "").encode("latin-1", "replace").translate(_LETTERS).split()


def count_words(docs: DataFrame, text: str = "text", min_letters: int = 5, min_count: int = 3) -> DataFrame:
    """Words of all whole texts with how often they occur: word, n.

    Missing and empty texts have no words, and repeated rows count each time. Other columns are ignored.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts: Counter[bytes] = Counter()
            for value in batch.column(0):
                counts.update(letter_runs(value.as_py()))
            kept = [w for w in counts if len(w) >= min_letters]
            yield pa.RecordBatch.from_arrays([pa.array([w.decode("latin-1") for w in kept], pa.string()),
                                              pa.array([counts[w] for w in kept], pa.int64())], ["word", "n"])

    return docs.select(text).mapInArrow(count, "word string, n long").groupBy("word").agg(
        F.sum("n").alias("n")).filter(F.col("n") >= min_count)


def longest_gram(letters: int) -> int:
    """Longest gram for words of so many letters: half the marked word, so that an edit always leaves one."""
    return max(SHORTEST, min(LONGEST, (letters + 2) // 2))


def decompose(word: str, common: Mapping[str, int], longest: int) -> list[tuple[str, int]]:
    """The word's grams with their ends: from each place the shortest piece that is not common.

    Pieces inside an earlier one are left out.
    """
    marked, grams, covered = f"^{word}$", [], 0
    for start in range(len(marked) - 1):
        end = start + SHORTEST
        while end < len(marked) and end - start < longest and marked[start:end] in common:
            end += 1
        if end > covered:
            grams.append((marked[start:end], end))
            covered = end
    return grams


def grams_left(grams: list[tuple[str, int]], letters: int, longest: int) -> int:
    """The fewest different grams that one edit leaves.

    An edit at place i can change or cover only grams that end within ``longest`` places after it.
    """
    return min(len({g for g, end in grams if end <= i or end > i + longest}) for i in range(1, letters + 2))


def letter_bits(word: str) -> int:
    """A bit for each letter and how often it has occurred so far; one edit changes at most two bits."""
    seen: Counter[str] = Counter()
    bits = 0
    for letter in word:
        bits |= 1 << (ord(letter) + 29 * seen[letter]) % 63
        seen[letter] += 1
    return bits


def common_grams(words: DataFrame, min_list: int = 20, max_grams: int = 50_000) -> dict[str, int]:
    """The gram dictionary: pieces that more than ``min_list`` places in words share, with their number.

    The limit rises with the number of places, so that there are never more than ``max_grams``.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts: Counter[str] = Counter()
            for word in batch.column(0).to_pylist():
                marked = f"^{word}$"
                counts.update(marked[i:i + size] for size in range(SHORTEST, longest_gram(len(word)) + 1)
                              for i in range(len(marked) - size + 1))
            yield pa.RecordBatch.from_arrays([pa.array(list(counts), pa.string()),
                                              pa.array(list(counts.values()), pa.int64())], ["gram", "places"])

    counts = settle(words.select("word").mapInArrow(count, "gram string, places long").groupBy("gram").agg(
        F.sum("places").alias("places")), "grams")
    total = counts.agg(F.sum("places")).first()[0] or 0
    return {r.gram: r.places for r in counts.filter(
        F.col("places") > max(min_list, total // max_grams)).collect()}


def near_words(words: DataFrame) -> DataFrame:
    """Pairs of words that differ by one inserted, deleted or replaced character, in both orders: word, near.

    ``words`` has distinct words of two or more characters; shorter ones are near nothing.
    """
    common = words.sparkSession.sparkContext.broadcast(common_grams(words))

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # A pair meets under the length of its shorter word, so every word is listed under two lengths.
        known = common.value
        for batch in batches:
            rows: list[tuple[int, str, str, int, list[str], int]] = []
            for word in batch.column(0).to_pylist():
                bits = letter_bits(word)
                for letters in {len(word), max(2, len(word) - 1)}:
                    longest = longest_gram(letters)
                    parts = decompose(word, known, longest)
                    left = grams_left(parts, len(word), longest)
                    grams = sorted({g for g, _ in parts}, key=lambda g: (known.get(g, 0), g))
                    rows += [(letters, g, word, bits, grams, left) for g in grams[:len(grams) - left + 1]]
            columns = zip(*rows) if rows else [()] * 6
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names)

    names = ["letters", "gram", "word", "bits", "grams", "left"]
    types = [pa.int32(), pa.string(), pa.string(), pa.int64(), pa.list_(pa.string()), pa.int32()]
    # Two words that share enough grams share one of their rarest; only those lists are joined.
    lists = settle(words.select("word").filter(F.char_length("word") > 1).mapInArrow(
        index, "letters int, gram string, word string, bits long, grams array<string>, left int"), "gram_lists")
    size = F.char_length("a.word")
    pairs = lists.alias("a").join(lists.alias("b"), ["letters", "gram"]).filter(
        (size == F.col("letters")) & ((F.char_length("b.word") > size) | (F.col("a.word") < F.col("b.word")))
        & (F.bit_count(F.col("a.bits").bitwiseXOR(F.col("b.bits"))) <= 2)
        & (F.size(F.array_intersect("a.grams", "b.grams")) >= F.greatest("a.left", "b.left"))
        & (F.levenshtein("a.word", "b.word", 1) == 1))
    pairs = settle(pairs.select(F.col("a.word").alias("word"), F.col("b.word").alias("near")).distinct(), "near_words")
    return pairs.union(pairs.select("near", "word"))


def spelling_groups(words: DataFrame, ratio: int = 2) -> DataFrame:
    """Every word with its more usual form: word, form, root, n, n_near, form_n.

    ``words`` holds distinct words and their counts (word, n). A word's form is its near word of
    largest n, the first in code-point order among equals, if that occurs at least ``ratio`` times
    as often (2 or more); otherwise form and form_n are NULL. ``root`` is where following the forms ends.
    """
    words = settle(words.select("word", "n"), "words")
    near = near_words(words).join(words.withColumnsRenamed({"word": "near", "n": "near_n"}), "near")
    best = near.groupBy("word").agg(F.count("*").alias("n_near"), F.min(
        F.struct((-F.col("near_n")).alias("less"), "near")).alias("best"))
    usual = -F.col("best.less") >= F.col("n") * ratio
    found = settle(words.join(best, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(usual, F.col("best.near")).alias("form"),
        F.when(usual, -F.col("best.less")).alias("form_n")), "spellings")
    # Counts at least double with every step, which bounds the steps; each round doubles those taken.
    steps = (found.agg(F.max("form_n")).first()[0] or 1).bit_length()
    roots = found.filter("form is not null").select("word", F.col("form").alias("root"))
    for _ in range(steps.bit_length()):
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("further"))
        roots = settle(roots.join(further, "root", "left").select(
            "word", F.coalesce("further", "root").alias("root")), "roots")
    return found.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
